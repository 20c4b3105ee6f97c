"""Column expressions for keyword text."""

import unicodedata

import pandas as pd
from pyspark.sql import Column
from pyspark.sql.functions import (
    array_distinct,
    coalesce,
    concat,
    left,
    length,
    lit,
    lower,
    octet_length,
    pandas_udf,
    regexp_extract_all,
    regexp_replace,
    substr,
    translate,
    when,
)


def quoted(name: str) -> str:
    """Quote ``name`` as a Spark identifier, so it may contain spaces, dots and backticks."""
    return "`" + name.replace("`", "``") + "`"


def keyword_to_column_name(keyword: Column) -> Column:
    """Convert a keyword to its stored column name by replacing spaces with underscores."""
    return translate(keyword, " ", "_")


def words(text: Column) -> Column:
    """Tokenize text into distinct lowercase words with accents removed.

    A word is a maximal run of letters and decimal digits. Unicode NFD normalization is the
    only step with no Spark built-in, so only non-ASCII texts are sent to the pandas UDF.
    """

    @pandas_udf("string")
    def normalize_nfd(texts: pd.Series) -> pd.Series:
        return texts.map(
            lambda value: unicodedata.normalize("NFD", value), na_action="ignore"
        )

    non_ascii_text = when(octet_length(text) > length(text), text)
    normalized = lower(
        coalesce(regexp_replace(normalize_nfd(non_ascii_text), r"\p{M}+", ""), text)
    )
    return array_distinct(regexp_extract_all(normalized, lit(r"[\p{L}\p{Nd}]+"), 0))


def remove_char_at(text: Column, position: Column) -> Column:
    """Remove the character at the 1-based ``position``; position 0 removes nothing."""
    return concat(left(text, position - 1), substr(text, position + 1))
