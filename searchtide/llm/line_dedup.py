"""Remove boilerplate lines shared across many sites, such as notices and navigation.

Line frequency is measured in distinct sites, so a line repeated on every page of a single site is
retained. Counts are estimated with HyperLogLog sketches, which are merged map-side before the
shuffle: even a line on a billion pages costs only one small sketch per task. Exact counts are
computed only for lines whose estimate is within the error margin of the threshold.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_except,
    array_join,
    btrim,
    col,
    count_distinct,
    hll_sketch_agg,
    hll_sketch_estimate,
    lit,
    md5,
    posexplode,
    size,
    split,
    struct,
    transform,
    unhex,
    when,
    xxhash64,
)

from searchtide.llm.frames import (
    DOCUMENT_KEY,
    select_keyed_texts,
    let,
    checkpoint_and_free_shuffles,
    with_findings,
)
from searchtide.operators.skew import join_lookup

MIN_SITES = 10
SKETCH_BITS = 10

# Estimates within this many standard errors of the threshold are verified with an exact count.
SKETCH_ERROR_MARGIN = 6


def remove_boilerplate(
    documents: DataFrame,
    site: Column | str = "source",
    min_sites: int = MIN_SITES,
    keep_first: bool = False,
    sketch_bits: int = SKETCH_BITS,
) -> DataFrame:
    """Remove lines from ``text`` that appear on at least ``min_sites`` distinct sites.

    Adds ``n_lines`` (counted before removal) and ``n_removed_lines``. Lines are compared after
    trimming spaces, tabs and carriage returns, and blank lines are always retained. Documents with
    a null site are cleaned but do not contribute to site counts. Null text remains null.

    With ``keep_first``, each line is retained in the document with the lowest ``doc_id`` that
    contains it, which preserves one copy of an article mirrored on many sites.
    """
    lines = checkpoint_and_free_shuffles(
        _explode_lines(documents, col(site) if isinstance(site, str) else site)
    )
    lines_to_remove = join_lookup(
        lines, _find_boilerplate_lines(lines, min_sites, sketch_bits), ["line_hash"]
    )
    if keep_first:
        lines_to_remove = lines_to_remove.filter(
            ~col("doc_id").eqNullSafe(col("first_doc_id"))
        )
    return with_findings(documents, lines_to_remove, col("line_no"), _remove_lines)


def _explode_lines(documents: DataFrame, site: Column) -> DataFrame:
    """Explode documents into one row per non-blank line, keeping only keys and hashes."""
    site_hash = when(site.isNotNull(), xxhash64(site)).alias("site")
    trimmed_line = btrim("line", lit(" \t\r"))
    return (
        select_keyed_texts(documents, site_hash)
        .select(
            *DOCUMENT_KEY,
            "site",
            posexplode(split("text", "\n")).alias("line_no", "line")
        )
        .filter(trimmed_line != "")
        .select(
            *DOCUMENT_KEY,
            "site",
            "line_no",
            unhex(md5(trimmed_line)).alias("line_hash")
        )
    )


def _find_boilerplate_lines(
    lines: DataFrame, min_sites: int, sketch_bits: int
) -> DataFrame:
    """Return the hash and lowest ``doc_id`` of each line found on at least ``min_sites`` sites."""
    margin = max(1, min_sites * SKETCH_ERROR_MARGIN * 1.04 / 2 ** (sketch_bits / 2))
    approx_site_count = hll_sketch_estimate(hll_sketch_agg("site", sketch_bits))
    first_doc_id = F.min("doc_id").alias("first_doc_id")
    candidates = checkpoint_and_free_shuffles(
        lines.groupBy("line_hash")
        .agg(approx_site_count.alias("sites"), first_doc_id)
        .filter(col("sites") >= min_sites - margin)
    )
    is_above_margin = col("sites") > min_sites + margin
    borderline_hashes = candidates.filter(~is_above_margin).select("line_hash")
    verified_lines = (
        join_lookup(lines, borderline_hashes, ["line_hash"], "left_semi")
        .groupBy("line_hash")
        .agg(count_distinct("site").alias("sites"), first_doc_id)
        .filter(col("sites") >= min_sites)
    )
    return candidates.filter(is_above_margin).unionByName(verified_lines).drop("sites")


def _remove_lines(removed: Column) -> Column:
    def build_result(lines: Column) -> Column:
        retained_indices = array_except(
            transform(lines, lambda _, line_no: line_no), removed
        )
        cleaned_text = array_join(
            transform(retained_indices, lambda line_no: lines[line_no]), "\n"
        )
        return struct(
            when(size(removed) > 0, cleaned_text).otherwise(col("text")).alias("text"),
            when(col("text") != "", size(lines))
            .otherwise(0)
            .cast("bigint")
            .alias("n_lines"),
            size(removed).cast("bigint").alias("n_removed_lines"),
        )

    return let(split("text", "\n"), build_result)
