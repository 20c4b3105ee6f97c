"""Column expressions for parsing whole CSV files stored in a string column.

``from_csv`` needs one schema for all rows and tolerates malformed quoting. Hand-off files each
have their own header and must be rejected if they violate RFC 4180, so they are parsed with
regular expressions instead. Every quantifier is possessive, which keeps matching linear and
avoids stack overflows on large files.
"""

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_join,
    concat,
    length,
    lit,
    regexp_extract,
    regexp_extract_all,
    replace,
    split,
    substring,
    transform,
    when,
)

_FIELD_PATTERN = r'(?>"(?:[^"]++|"")*+"|[^",\r\n]*+)'
_FILE_PATTERN = rf"\A{_FIELD_PATTERN}(?:(?:,|\r?\n){_FIELD_PATTERN})*+\z"
_RECORD_PATTERN = r'(?:"[^"]*+"|[^"\r\n]++)++'

# The pattern a field must match to be a valid value of each type, narrowest type first.
TYPE_PATTERNS = {
    "integer": r"\A-?[0-9]++\z",
    "double": r"\A-?[0-9]++(?:\.[0-9]++)?\z",
    "boolean": r"\A(?:True|False)\z",
}


def parse_csv_records(content: Column) -> Column:
    """Parse a file into records, each an array of fields; null if it is null or badly quoted.

    Lines end in LF or CRLF. Empty lines are skipped and empty fields are null.
    """
    records = regexp_extract_all(content, lit(_RECORD_PATTERN), 0)
    return when(content.rlike(_FILE_PATTERN), transform(records, _parse_fields))


def format_csv_line(fields: Column) -> Column:
    """Format fields as an unterminated CSV line that :func:`parse_csv_records` can parse back."""
    return array_join(transform(fields, _quote), ",", "")


def parse_bigint(field: Column) -> Column:
    """Parse a field like ``37``, ``-37`` or ``37.0`` as a bigint; null for anything else."""
    return regexp_extract(field, r"\A(-?[0-9]++)(?:\.0)?\z", 1).try_cast("bigint")


def _parse_fields(record: Column) -> Column:
    """Parse a record into fields. Most have no quotes or empty fields and use a plain split."""
    terminated = concat(record, lit(","))
    has_empty_field = record.startswith(",") | terminated.contains(",,")
    fields = transform(
        regexp_extract_all(terminated, lit(f"({_FIELD_PATTERN}),"), 1), _unquote
    )
    return when(has_empty_field | record.contains('"'), fields).otherwise(
        split(record, ",")
    )


def _quote(field: Column) -> Column:
    escaped = concat(lit('"'), replace(field, lit('"'), lit('""')), lit('"'))
    return when(field.rlike(r'[",\r\n]'), escaped).otherwise(field)


def _unquote(field: Column) -> Column:
    inner = substring(field, 2, length(field) - 2)
    return (
        when(field.isin("", '""'), None)
        .when(field.startswith('"'), replace(inner, lit('""'), lit('"')))
        .otherwise(field)
    )
