"""Parse and generate CSV hand-off files (one per row) with score columns named after keywords."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_contains,
    array_distinct,
    array_position,
    coalesce,
    col,
    concat,
    explode,
    forall,
    get,
    greatest,
    lit,
    nullif,
    posexplode,
    posexplode_outer,
    row_number,
    size,
    transform,
    when,
)

from searchtide.functions.csv_text import (
    TYPE_PATTERNS,
    format_csv_line,
    parse_csv_records,
    parse_bigint,
)
from searchtide.functions.scores import SCORE_COLUMN_BY_SLOT, SCORE_COLUMNS
from searchtide.layouts import LAYOUTS, Layout
from searchtide.operators.columns import evaluate_once
from searchtide.operators.conformance import Rule, first_violation
from searchtide.operators.skew import repartition_by_keys
from searchtide.operators.watchlists import slot_keyword, slot_keywords, with_keywords


def parse_files(files: DataFrame) -> DataFrame:
    """Parse each file, adding its ``header``, its data ``records`` and an ``is_table`` flag.

    ``is_table`` is true if the file is correctly quoted, non-empty and has a constant field count.
    """
    lines = col("lines")
    header = get(lines, 0)
    is_table = header.isNotNull() & forall(
        lines, lambda line: size(line) == size(header)
    )
    return (
        evaluate_once(files, lines=parse_csv_records(col("body")))
        .withColumns(
            {
                "header": header,
                "records": F.slice(lines, 2, greatest(size(lines), lit(0))),
                "is_table": is_table,
            }
        )
        .drop("lines")
    )


def validate_files(files: DataFrame, watchlists: DataFrame) -> DataFrame:
    """Parse files and assign each the first ``status`` that applies.

    ``unknown``: no such watchlist or kind. ``malformed``: not a CSV table. ``bad_header``: a
    required column is missing or duplicated. Otherwise ``ok``; field values are not validated.
    """
    fixed_headers = coalesce(
        *(
            when(col("kind") == layout.dataset, lit(list(layout.csv_names.values())))
            for layout in LAYOUTS
        )
    )
    required_headers = concat(fixed_headers, array_compact(slot_keywords()))
    status = (
        when(required_headers.isNull(), "unknown")
        .when(~col("is_table"), "malformed")
        .when(~forall(required_headers, _is_in_header_once), "bad_header")
        .otherwise("ok")
    )
    files_with_keywords = repartition_by_keys(
        with_keywords(files, watchlists, "left"), "file_id"
    )
    return parse_files(files_with_keywords).withColumn("status", status)


def extract_file_rows(validated_files: DataFrame, layout: Layout) -> DataFrame:
    """Extract the records of the ``ok`` files as wide rows, mapping fields by header name.

    Non-integer scores are reported in ``problem``. A file that yields no records produces one
    placeholder row, whose ``is_row`` is false and whose ``problem`` is the file's status unless
    that is ``ok``.
    """
    header_names = {
        **{column: lit(name) for column, name in layout.csv_names.items()},
        **{column: slot_keyword(slot) for slot, column in SCORE_COLUMN_BY_SLOT.items()},
    }
    positions = [
        (array_position("header", name) - 1).cast("int").alias(column)
        for column, name in header_names.items()
    ]
    parsed_scores = {name: parse_bigint(col(name)) for name in SCORE_COLUMNS}
    parse_rules = [
        Rule(name, "not_a_score", col(name).isNotNull() & score.isNull())
        for name, score in parsed_scores.items()
    ]
    records = when(col("status") == "ok", col("records"))
    problem = coalesce(nullif("status", lit("ok")), first_violation(parse_rules))
    return (
        validated_files.select(
            "file_id", "watchlist_id", "status", "records", *positions
        )
        .select("*", posexplode_outer(records).alias("record_no", "record"))
        .withColumns({column: get("record", col(column)) for column in header_names})
        .withColumns(
            {"problem": problem, "is_row": col("record").isNotNull(), **parsed_scores}
        )
        .select("file_id", "record_no", *layout.columns, "problem", "is_row")
    )


def to_csv_lines(df: DataFrame, watchlists: DataFrame, layout: Layout) -> DataFrame:
    """Serialize rows as numbered CSV lines, with one file per watchlist that has rows.

    Each file has an unnamed index column and one column per distinct keyword, as a dataframe
    library would export it, and can be read by :func:`extract_file_rows`.
    """
    keywords = array_distinct(array_compact(slot_keywords()))
    leading = layout.columns[1 : layout.columns.index(SCORE_COLUMNS[0])]
    trailing = [name for name in layout.csv_names if name not in leading]

    def get_headers(columns: list[str]) -> Column:
        return array(*(lit(layout.csv_names[name]) for name in columns))

    header = concat(
        array(lit("")), get_headers(leading), keywords, get_headers(trailing)
    )
    slots = transform(keywords, lambda name: array_position("keywords", name)).alias(
        "slots"
    )
    files = watchlists.select(
        "watchlist_id", format_csv_line(header).alias("header"), slots
    )

    line_no = col("line_no")
    scores = array(*SCORE_COLUMNS).cast("array<string>")
    record = concat(
        array((line_no - 1).cast("string"), *leading),
        F.filter(scores, lambda _, position: array_contains("slots", position + 1)),
        array(*trailing),
    )
    file_window = Window.partitionBy("watchlist_id").orderBy(*layout.columns[1:])
    # Explode the first record into two rows to emit the header as line 0.
    line_numbers = when(line_no == 1, lit([0, 1])).otherwise(array(line_no))
    line = when(line_no == 0, col("header")).otherwise(format_csv_line(record))
    return (
        repartition_by_keys(df.select(*layout.columns), "watchlist_id")
        .withColumn("line_no", row_number().over(file_window))
        .join(files, "watchlist_id")
        .withColumn("line_no", explode(line_numbers))
        .select("watchlist_id", "line_no", line.alias("line"))
    )


def infer_column_types(files: DataFrame) -> DataFrame:
    """Infer the narrowest type that fits each named column of each well-formed file."""
    values = col("values")
    inferred_type = when(size(values) == 0, "empty")
    for type_name, pattern in TYPE_PATTERNS.items():
        inferred_type = inferred_type.when(_all_match(values, pattern), type_name)
    fields = transform("records", lambda record: get(record, col("position")))
    return (
        parse_files(repartition_by_keys(files, "file_id"))
        .filter("is_table")
        .select(
            "file_id", "records", posexplode("header").alias("position", "column_name")
        )
        .filter(col("column_name").isNotNull())
        .withColumn("values", array_compact(fields))
        .select(
            "file_id",
            (col("position") + 1).alias("column_no"),
            "column_name",
            inferred_type.otherwise("string").alias("inferred_type"),
            size(values).cast("bigint").alias("value_count"),
            (size("records") - size(values)).cast("bigint").alias("null_count"),
        )
    )


def _is_in_header_once(name: Column) -> Column:
    return size(F.filter("header", lambda field: field == name)) == 1


def _all_match(values: Column, pattern: str) -> Column:
    return forall(values, lambda value: value.rlike(pattern))
