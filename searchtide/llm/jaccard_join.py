"""Cluster near-duplicate documents with an exact Jaccard self-join on word shingles.

1. Identical texts are deduplicated into one shingle *set*. A set is pruned once too many of its
   shingles are known to be unique to it. Probing part of the hash space is enough to prune most.
2. The remaining sets sort their shingles by ascending frequency for prefix filtering: similar
   sets must have overlapping prefixes.
3. Candidates are generated from *signatures*, using the size-aware method of Deng, Tao and Li,
   "Overlap Set Similarity Joins with Theoretical Guarantees" (2018). *Light* sets enumerate pairs
   of their rarest shingles; *heavy* sets use the inverted lists of single shingles. The size
   boundary between the two is chosen to minimise the estimated cost.
4. Each signature uses its most typical set as pivot, and all signatures with the same pivot form
   one *cell*, so a set is shuffled once per cell rather than once per signature. Cells are split
   into bounded blocks, whose tasks compute exact overlaps and return only a spanning forest.
5. Two blocks of a cell are compared only if one contains sets outside the cell's largest
   component. A huge near-duplicate cluster therefore takes linear work, and no stage emits its
   pairs.

Texts and shingles are identified by 64-bit hashes; nothing else is approximate.
"""

from fractions import Fraction
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_distinct,
    array_remove,
    avg,
    bool_or,
    ceil,
    coalesce,
    col,
    collect_list,
    explode,
    first,
    flatten,
    floor,
    greatest,
    isnull,
    least,
    length,
    lit,
    log2,
    pmod,
    sequence,
    shiftleft,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
    zeroifnull,
)

from searchtide.llm.batches import with_kernel_columns, map_blocks
from searchtide.llm.frames import (
    checkpoint_and_free_shuffles,
    unique_column_name,
    with_struct_fields,
)
from searchtide.llm.kernels.arrays import to_list_array
from searchtide.llm.kernels.shingles import (
    find_component_roots,
    compute_jaccard_adjacency,
    compute_overlap_matrix,
    build_shingle_sets,
)
from searchtide.operators.components import connected_components
from searchtide.operators.skew import (
    join_lookup,
    join_summary,
    mark_possible_matches,
    repartition_by_keys,
)

THRESHOLD = 0.75
SHINGLE_WORDS = 5

# Approximate number of shingles per block. Each set adds a fixed overhead of SET_LOAD.
BLOCK_LOAD = 1 << 20
SET_LOAD = 1 << 11

# Most sets in a large cell need few comparisons, so the first pass uses this many times more blocks.
PIVOT_BLOCKS = 8

# The initial probe covers this multiple of the fraction of a set's shingles that a match may lack.
PROBE_FACTOR = 1.4

# Each subset is a shuffled row, which costs about as much as scanning this many postings in a task.
SUBSET_COST = 100


class _JoinCandidates(NamedTuple):
    """All texts, statistics per distinct set, the candidate sets, and their cell assignments."""

    threshold: Fraction
    texts: DataFrame
    census: DataFrame
    sets: DataFrame
    members: DataFrame


def similarity_classes(
    documents: DataFrame,
    threshold: float = THRESHOLD,
    shingle_words: int = SHINGLE_WORDS,
    boundary: int | None = None,
    block_load: int = BLOCK_LOAD,
) -> DataFrame:
    """Add ``n_shingles`` and ``component_id``, the smallest ``doc_id`` in the connected component.

    Two documents are linked if their shingle sets have a Jaccard similarity of at least
    ``threshold``. Words are split on ASCII whitespace, ASCII case is ignored, and a text with too
    few words forms a single shingle. A null or blank text has no shingles and no links.
    A row with a null id is linked like any other, but never supplies the component id.

    ``boundary`` overrides the minimum size of a heavy set. Neither it nor ``block_load`` affects
    the result.
    """
    classes = _compute_similarity_classes(
        documents, threshold, shingle_words, boundary, block_load
    )
    class_col_name = unique_column_name(documents, "class")
    class_col = col(class_col_name)
    component_id = when(class_col["size"] > 0, class_col["first"]["doc_id"]).otherwise(
        col("doc_id")
    )
    labelled = _with_similarity_class(documents, classes, class_col_name)
    return labelled.withColumns(
        {"n_shingles": class_col["size"], "component_id": component_id}
    ).drop(class_col_name)


def drop_near_duplicates(
    documents: DataFrame,
    threshold: float = THRESHOLD,
    shingle_words: int = SHINGLE_WORDS,
) -> DataFrame:
    """Keep the row with the smallest ``doc_id`` in each of the :func:`similarity_classes`.

    Exactly one row is kept if ids tie or are all null. Texts without words are always kept.
    """
    classes = _compute_similarity_classes(
        documents, threshold, shingle_words, None, BLOCK_LOAD
    )
    class_col_name = unique_column_name(documents, "class")
    class_col = col(class_col_name)
    representatives = classes.filter(col("set_id") == col("first.set_id"))
    labelled = _with_similarity_class(documents, representatives, class_col_name)
    is_representative = col("doc_id").eqNullSafe(class_col["first"]["doc_id"])
    has_duplicates = (class_col["size"] > 0) & (class_col["first"]["rows"] > 1)
    retained_docs = labelled.filter((class_col["size"] == 0) | is_representative)
    if representatives.filter((col("size") > 0) & (col("first.rows") > 1)).isEmpty():
        return retained_docs.drop(class_col_name)
    deduplicated = retained_docs.filter(has_duplicates).dropDuplicates([class_col_name])
    return (
        retained_docs.filter(~has_duplicates)
        .unionByName(deduplicated)
        .drop(class_col_name)
    )


def count_links(
    documents: DataFrame,
    threshold: float = THRESHOLD,
    shingle_words: int = SHINGLE_WORDS,
    block_load: int = BLOCK_LOAD,
) -> DataFrame:
    """Add ``n_links``, the number of other rows directly linked to each document.

    No pairs are emitted, but every pair of blocks in a cell must be compared. Unlike in
    :func:`similarity_classes`, the work is quadratic in the number of distinct texts per cluster.
    """
    candidates = _generate_candidates(
        documents, threshold, shingle_words, None, block_load
    )
    copy_counts = checkpoint_and_free_shuffles(
        candidates.texts.groupBy("set_id").agg(F.count("*").alias("copies"))
    )
    n_links = col("copies") - 1 + zeroifnull("partners")
    link_counts = (
        candidates.census.join(copy_counts, "set_id")
        .join(_count_linked_rows(candidates, copy_counts), "set_id", "left")
        .select("set_id", when(col("size") > 0, n_links).otherwise(0).alias("n_links"))
    )
    class_col_name = unique_column_name(documents, "class")
    return with_struct_fields(
        _with_similarity_class(documents, link_counts, class_col_name),
        col(class_col_name),
    ).drop(class_col_name)


def _with_similarity_class(
    documents: DataFrame, classes: DataFrame, name: str
) -> DataFrame:
    """Join ``classes`` to the documents by set id, adding its columns as the struct ``name``."""
    join_key = unique_column_name(documents, "set_id")
    value_cols = classes.drop("set_id").columns
    lookup = classes.select(
        col("set_id").alias(join_key), struct(*value_cols).alias(name)
    )
    return join_lookup(
        documents.withColumn(join_key, xxhash64("text")), lookup, [join_key]
    ).drop(join_key)


def _generate_candidates(
    documents: DataFrame,
    threshold: float,
    words: int,
    boundary: int | None,
    block_load: int,
) -> _JoinCandidates:
    if not 0 < threshold <= 1:
        raise ValueError("threshold must be above 0 and at most 1")
    exact_threshold = Fraction(threshold).limit_denominator()
    texts = documents.select("text", xxhash64("text").alias("set_id"), "doc_id")
    set_stats = checkpoint_and_free_shuffles(
        _compute_set_stats(texts, exact_threshold, words)
    )
    sets = checkpoint_and_free_shuffles(
        _rank_set_shingles(texts, set_stats, exact_threshold, words)
    )
    boundary = choose_size_boundary(sets) if boundary is None else boundary
    members = checkpoint_and_free_shuffles(
        _assign_cells(
            checkpoint_and_free_shuffles(
                _generate_signatures(sets, exact_threshold, boundary)
            ),
            block_load,
        )
    )
    return _JoinCandidates(exact_threshold, texts, set_stats, sets, members)


def _compute_similarity_classes(
    documents: DataFrame,
    threshold: float,
    words: int,
    boundary: int | None,
    block_load: int,
) -> DataFrame:
    """Return each ``set_id`` with its ``size`` and the ``first`` document of its component."""
    candidates = _generate_candidates(
        documents, threshold, words, boundary, block_load // PIVOT_BLOCKS
    )
    roots = _find_connected_components(
        candidates.members, candidates.sets, candidates.threshold, block_load
    )
    sort_key = struct(isnull("doc_id").alias("is_null"), "doc_id", "set_id", "rows")
    first_docs = (
        candidates.texts.groupBy("set_id", "doc_id")
        .agg(F.count("*").alias("rows"))
        .groupBy("set_id")
        .agg(F.min(sort_key).alias("first"))
    )
    sets_with_root = checkpoint_and_free_shuffles(
        _with_component_root(first_docs.join(candidates.census, "set_id"), roots)
    )
    components = sets_with_root.groupBy("root").agg(
        F.min("first").alias("leader"), F.count("*").alias("sets")
    )
    sets_with_leader = join_lookup(
        sets_with_root,
        components.filter(col("sets") > 1).drop("sets"),
        ["root"],
        "left",
    )
    return checkpoint_and_free_shuffles(
        sets_with_leader.select(
            "set_id", "size", coalesce("leader", "first").alias("first")
        )
    )


def _with_component_root(sets: DataFrame, roots: DataFrame) -> DataFrame:
    joined = sets.join(roots.toDF("set_id", "root"), "set_id", "left")
    return joined.withColumn("root", coalesce("root", "set_id"))


def _min_required_overlap(threshold: Fraction) -> Column:
    """Return the minimum number of shingles a set must share with another set to be linked."""
    return ceil(col("size") * threshold.numerator / threshold.denominator)


def _compute_set_stats(texts: DataFrame, threshold: Fraction, words: int) -> DataFrame:
    """Compute each set's ``size`` and ``private``, the number of probed shingles unique to it."""
    hash_cutoff = min(int(PROBE_FACTOR * (1 - threshold) * 2**64), 2**64 - 1)

    def extract_probes(column: pa.Array, set_ids: pa.Array) -> list:
        row_indices, hashes = build_shingle_sets(column, words)
        is_probed = hashes < hash_cutoff
        probes = to_list_array(
            hashes[is_probed].view("int64"), row_indices[is_probed], len(column)
        )
        return [set_ids, np.bincount(row_indices, minlength=len(column)), probes]

    schema = "set_id bigint, size bigint, probes array<bigint>"
    # Append the set id as a sentinel probe so that sets with no unique shingles stay in the output.
    exploded_probe = explode(array_append("probes", col("set_id"))).alias("probe")
    return (
        map_blocks(texts.select("text", "set_id"), extract_probes, schema)
        .select("set_id", "size", exploded_probe)
        .groupBy("probe")
        .agg(F.min("set_id"), F.max("set_id"), F.max("size"))
        .toDF("probe", "set_id", "last_set_id", "size")
        .filter(col("set_id") == col("last_set_id"))
        .groupBy("set_id")
        .agg(F.max("size").alias("size"), (F.count("*") - 1).alias("private"))
    )


def _rank_set_shingles(
    texts: DataFrame, set_stats: DataFrame, threshold: Fraction, words: int
) -> DataFrame:
    """Return the candidate sets with their ``shared`` shingles sorted by ascending frequency.

    Any linked set contains one of the first ``prefix`` of these. ``typicality`` is high for sets
    with frequent shingles, and ``scan_cost`` estimates the postings scanned for the prefix.
    """

    def extract_shingles(column: pa.Array) -> list:
        row_indices, hashes = build_shingle_sets(column, words)
        return [to_list_array(hashes.view("int64"), row_indices, len(column))]

    min_overlap = _min_required_overlap(threshold)
    candidate_stats = set_stats.filter(
        (col("size") > 0) & (col("size") - col("private") >= min_overlap)
    )
    prefiltered_texts = mark_possible_matches(
        texts, candidate_stats, "set_id", "is_likely"
    ).filter("is_likely")
    distinct_texts = prefiltered_texts.groupBy("set_id").agg(
        first("text").alias("text")
    )
    candidate_texts = distinct_texts.join(candidate_stats, "set_id", "left_semi")
    sets = with_kernel_columns(
        candidate_texts, extract_shingles, "shingles array<bigint>", "text"
    )
    postings = checkpoint_and_free_shuffles(sets.drop("text")).select(
        "set_id", explode("shingles").alias("shingle")
    )
    frequencies = postings.groupBy("shingle").count().filter(col("count") > 1)
    ranked = (
        repartition_by_keys(join_lookup(postings, frequencies, ["shingle"]), "set_id")
        .groupBy("set_id")
        .agg(
            sort_array(collect_list(struct("count", "shingle"))).alias("ranked"),
            avg(floor(16 * log2("count"))).alias("commonness"),
        )
        .join(candidate_stats, "set_id")
        .withColumn("prefix", (F.size("ranked") - min_overlap + 1).cast("int"))
        .filter(col("prefix") > 0)
    )
    posting_counts = F.slice(col("ranked.count"), 1, col("prefix"))
    max_sets_per_block = lit(BLOCK_LOAD // SET_LOAD)
    scan_cost = aggregate(
        posting_counts,
        lit(0.0),
        lambda acc, count: acc + least(count, max_sets_per_block),
    )
    return ranked.select(
        "set_id",
        "size",
        "prefix",
        col("ranked.shingle").alias("shared"),
        (col("commonness") * F.size("ranked") / col("size")).alias("typicality"),
        scan_cost.alias("scan_cost"),
    )


def choose_size_boundary(sets: DataFrame) -> int:
    """Return the cheapest power-of-two size for switching from subset enumeration to scanning."""
    n_subsets = col("prefix") * (col("prefix") + 1.0) / 2
    savings_by_size = sets.groupBy(length(F.bin("size")).alias("digits")).agg(
        F.sum(col("scan_cost") - SUBSET_COST * n_subsets)
    )
    boundary, best_saving, total_saving = 0, 0.0, 0.0
    for bit_length, saving in sorted(savings_by_size.collect()):
        total_saving += saving
        if total_saving > best_saving:
            boundary = 2**bit_length
            best_saving = total_saving
    return boundary


def _generate_signatures(
    sets: DataFrame, threshold: Fraction, boundary: int
) -> DataFrame:
    """Generate signatures such that any two linked sets share one that is ``active`` for either."""
    shared = col("shared")
    prefix = col("prefix")
    size = col("size")

    def hash_pairs_ending_at(second_index: Column) -> Column:
        first_indices = sequence(lit(0), second_index - 1)
        return transform(
            first_indices,
            lambda first_index: xxhash64(shared[first_index], shared[second_index]),
        )

    def build_postings(
        condition: Column, signatures: Column, is_active: Column
    ) -> DataFrame:
        load = (F.size("shared") + SET_LOAD).alias("load")
        signature = explode(signatures).alias("signature")
        return sets.filter(condition).select(
            "set_id", "typicality", load, is_active.alias("active"), signature
        )

    second_indices = sequence(lit(1), least(prefix, F.size(shared) - 1))
    pair_hashes = flatten(transform(second_indices, hash_pairs_ending_at))
    # Sets that can match on a single shingle may share no pair, so they also use the inverted lists.
    needs_scan = (size >= boundary) | (_min_required_overlap(threshold) < 2)
    may_match_heavy = size * threshold.denominator >= boundary * threshold.numerator
    light_postings = build_postings(
        (size < boundary) & (F.size(shared) > 1), pair_hashes, lit(True)
    )
    return light_postings.unionByName(
        build_postings(
            needs_scan | may_match_heavy, F.slice(shared, 1, prefix), needs_scan
        )
    )


def _assign_cells(signatures: DataFrame, block_load: int) -> DataFrame:
    """Assign sets to each ``cell``, keyed by its pivot, and add the cell's number of ``blocks``."""
    pivot = F.max(struct("typicality", "set_id"))["set_id"]
    has_candidate_pairs = (F.count("*") > 1) & bool_or("active")
    pivots = (
        signatures.groupBy("signature")
        .agg(pivot.alias("cell"), has_candidate_pairs.alias("is_useful"))
        .filter("is_useful")
        .select("signature", "cell")
    )
    joined = join_lookup(signatures, pivots, ["signature"])
    members = checkpoint_and_free_shuffles(
        joined.select("cell", "set_id", "load").distinct()
    )
    block_counts = members.groupBy("cell").agg(
        _required_block_count(col("load"), block_load).alias("blocks")
    )
    multi_block_cells = block_counts.filter(col("blocks") > 1)
    return join_lookup(members, multi_block_cells, ["cell"], "left").fillna(
        {"blocks": 1}
    )


def _required_block_count(load: Column, block_load: int) -> Column:
    return least(ceil(F.sum(load) / block_load), F.count(load)).cast("int")


def _assign_block(blocks: str, draw: int = 0) -> Column:
    return pmod(F.hash("set_id", lit(draw)), col(blocks))


def _tile_id(block: Column, other: Column) -> Column:
    """Return the id of the tile that compares two blocks of a cell."""
    return shiftleft(least(block, other).cast("bigint"), 32) + greatest(block, other)


def _find_connected_components(
    members: DataFrame, sets: DataFrame, threshold: Fraction, block_load: int
) -> DataFrame:
    """Map each linked set to the root of its component.

    Each set is hashed to two blocks, which connects a cluster even if the pivot is not part of it.
    """
    is_pivot = col("set_id") == col("cell")
    all_blocks = sequence(lit(0), col("blocks") - 1)
    hashed_blocks = array_distinct(
        array(_assign_block("blocks"), _assign_block("blocks", draw=1))
    )
    tiles = when(is_pivot, all_blocks).otherwise(hashed_blocks)
    roots = connected_components(
        _links(members.withColumn("tiles", tiles), sets, threshold)
    )

    multi_block_members = members.filter(col("blocks") > 1)
    if multi_block_members.isEmpty():
        return roots
    remaining_tiles = checkpoint_and_free_shuffles(
        _build_tiles_for_unmerged_sets(
            checkpoint_and_free_shuffles(
                _with_component_root(multi_block_members, roots)
            ),
            block_load,
        )
    )
    if remaining_tiles.isEmpty():
        return roots
    return connected_components(roots.union(_links(remaining_tiles, sets, threshold)))


def _build_tiles_for_unmerged_sets(members: DataFrame, block_load: int) -> DataFrame:
    """Pair each block of sets outside their cell's largest component with every other block."""
    main_components = (
        members.groupBy("cell", "root")
        .count()
        .groupBy("cell")
        .agg(
            F.max(struct("count", "root"))["root"].alias("main"),
            F.count("*").alias("roots"),
        )
        .filter(col("roots") > 1)
    )
    is_unmerged = col("root") != col("main")
    members_with_main = join_lookup(members, main_components, ["cell"])
    block_counts = members_with_main.groupBy("cell").agg(
        _required_block_count(when(is_unmerged, col("load")), block_load).alias(
            "stray_blocks"
        ),
        _required_block_count(when(~is_unmerged, col("load")), block_load).alias(
            "main_blocks"
        ),
    )
    n_unmerged_blocks = col("stray_blocks")
    n_blocks = col("stray_blocks") + col("main_blocks")
    block = when(is_unmerged, _assign_block("stray_blocks")).otherwise(
        n_unmerged_blocks + _assign_block("main_blocks")
    )
    paired_blocks = sequence(
        lit(0), when(is_unmerged, n_blocks).otherwise(n_unmerged_blocks) - 1
    )
    tiles = transform(
        array_remove(paired_blocks, block), lambda other: _tile_id(block, other)
    )
    return join_lookup(members_with_main, block_counts, ["cell"]).select(
        "cell", "set_id", tiles.alias("tiles")
    )


def _links(members: DataFrame, sets: DataFrame, threshold: Fraction) -> DataFrame:
    """Return a spanning forest of the links in each of the ``tiles`` assigned to ``members``."""

    def build_spanning_forest(tile: pa.Table) -> pa.Table:
        tile = tile.sort_by("set_id")
        ids = tile["set_id"].to_numpy()
        sizes = tile["size"].to_numpy()
        root_ids = ids[
            find_component_roots(
                compute_jaccard_adjacency(
                    tile["shared"].combine_chunks(), sizes, threshold
                )
            )
        ]
        return pa.table(
            {"set_id": ids[ids != root_ids], "other_id": root_ids[ids != root_ids]}
        )

    tiled_sets = join_summary(members, sets, ["set_id"]).select(
        "set_id", "size", "shared", "cell", explode("tiles").alias("tile")
    )
    groups = repartition_by_keys(tiled_sets, "cell", "tile").groupBy("cell", "tile")
    return groups.applyInArrow(build_spanning_forest, "set_id bigint, other_id bigint")


def _count_linked_rows(
    candidates: _JoinCandidates, copy_counts: DataFrame
) -> DataFrame:
    """For each set, count the rows of the other sets linked to it.

    Two sets may share several cells, so each pair is counted only in the one with the lowest id.
    """
    threshold = candidates.threshold

    def count_tile_links(tile: pa.Table) -> pa.Table:
        sizes, blocks, other_blocks = (
            tile[name].to_numpy() for name in ("size", "block", "other")
        )
        should_count = (other_blocks[:, None] == blocks) & (
            compute_overlap_matrix(tile["earlier"].combine_chunks()) == 0
        )
        adjacency = (
            compute_jaccard_adjacency(tile["shared"].combine_chunks(), sizes, threshold)
            & should_count
        )
        return pa.table(
            {
                "set_id": tile["set_id"],
                "partners": adjacency @ tile["copies"].to_numpy(),
            }
        )

    cells_by_set = candidates.members.groupBy("set_id").agg(
        collect_list("cell").alias("cells")
    )
    enriched_sets = candidates.sets.join(cells_by_set, "set_id").join(
        copy_counts, "set_id"
    )
    tiled_sets = (
        join_summary(candidates.members, enriched_sets, ["set_id"])
        .withColumn("earlier", F.filter("cells", lambda cell: cell < col("cell")))
        .withColumn("block", _assign_block("blocks"))
        .withColumn("other", explode(sequence(lit(0), col("blocks") - 1)))
        .withColumn("tile", _tile_id(col("block"), col("other")))
    )
    groups = repartition_by_keys(tiled_sets, "cell", "tile").groupBy("cell", "tile")
    partial_counts = groups.applyInArrow(
        count_tile_links, "set_id bigint, partners bigint"
    )
    return partial_counts.groupBy("set_id").agg(F.sum("partners").alias("partners"))
