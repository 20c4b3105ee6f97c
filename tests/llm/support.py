"""Helpers for building small test corpora. All texts in this directory are synthetic."""

import random

from searchtide.llm.tables import SCHEMAS
from tests.support import make_dataframe

NO_BROADCAST = {"spark.sql.autoBroadcastJoinThreshold": "-1"}


def generate_text(seed, num_words, syllables="ka lo mi ne su ta ri vo pe du"):
    """Generate a text of random pseudo-words. Different seeds share no long passage."""
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(syllables.split(), k=3)) for _ in range(num_words)
    )


def documents(spark, rows):
    """Build a documents DataFrame from tuples, or from plain texts with ids assigned from 0."""
    rows_with_ids = [
        row if isinstance(row, tuple) else (i, row) for i, row in enumerate(rows)
    ]
    return make_dataframe(spark, SCHEMAS["documents"], rows_with_ids).repartition(3)


def labels(spark, rows):
    return make_dataframe(spark, SCHEMAS["labels"], rows)


def benchmark(spark, rows):
    return make_dataframe(spark, SCHEMAS["benchmark"], rows)


def collect_by_id(df, *columns):
    """Collect ``columns`` into a dict keyed by ``doc_id``: tuples, or scalars for one column."""
    rows = df.select("doc_id", *columns).collect()
    return {row[0]: row[1] if len(columns) == 1 else tuple(row[1:]) for row in rows}


# Nulls in every column, blank and very long texts, and duplicate ids and rows.
EDGE_CASE_ROWS = [
    (-1, None, "en", "a", 0),
    (-2, "", None, "a", 0),
    (-3, " \t\r\n\x0b\x0c\n", "en", None, None),
    (-4, "Ünï çödé 🌊 日本語\x00 İ x", "de", "b", 1),
    (-5, generate_text("long", 30_000), "en", "b", 1),
    (-6, "a" * 3_000, "en", "b", 1),
    (-7, generate_text("twice", 90), "en", "c", 1),
    (-7, generate_text("twice", 90), "en", "c", 1),
    (-7, generate_text("same id", 90), "en", "c", 1),
    (None, generate_text("no id", 90), "en", "c", 1),
    (None, None, None, None, None),
]
