"""API for a single keyword list, with score columns named after the keywords."""

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, explode, lit, posexplode, sequence, when

from searchtide.functions import dates
from searchtide.functions.scores import SCORE_COLUMNS
from searchtide.layouts import BY_DATE, BY_REGION, Layout
from searchtide.operators import daily, handoff, regional
from searchtide.operators.columns import map_columns
from searchtide.operators.conformance import conform_types
from searchtide.operators.scope import filter_scope, filter_trailing
from searchtide.session import checkpoint_frame
from searchtide.sources.files import read_whole_text_files


@dataclass(frozen=True)
class KeywordList:
    """Any number of keywords to compare, within a country and category (``None`` means any)."""

    keywords: Sequence[str]
    geo: str | None = None
    category: int | None = None
    timeframe: str = dates.ONE_MONTH

    def __post_init__(self) -> None:
        if isinstance(self.keywords, str) or not self.keywords:
            raise ValueError("give a list of one or more keywords")

    def as_watchlist(self, spark: SparkSession) -> DataFrame:
        """Convert the list to a watchlists table, which every operator accepts.

        Each chunk of up to ten keywords becomes one row, numbered from 0.
        """
        chunks = array(*(lit(list(chunk)) for chunk in self._parts()))
        indexed_chunks = spark.range(1).select(
            posexplode(chunks).alias("part", "keywords")
        )
        return indexed_chunks.select(
            col("part").cast("bigint").alias("watchlist_id"),
            "keywords",
            lit(self.geo).cast("string").alias("geo"),
            lit(self.category).cast("int").alias("category"),
            lit(self.timeframe).alias("timeframe"),
            lit(0).alias("tz_minutes"),
        )

    def daily_interest(self, searches: DataFrame, as_of: date) -> DataFrame:
        """Return one row per ``date`` in the timeframe, with one score column per keyword."""
        scoped = filter_trailing(self._in_scope(searches), self.timeframe, as_of)
        wide_df = daily.daily_interest(
            scoped, self.as_watchlist(searches.sparkSession), as_of
        )
        return self.named(wide_df, BY_DATE)

    def regional_interest(
        self, searches: DataFrame, places: DataFrame, as_of: date
    ) -> DataFrame:
        """Return one row per region for the trailing month, with one score column per keyword."""
        watchlist = self.as_watchlist(searches.sparkSession)
        wide_df = regional.regional_interest(
            self._in_scope(searches), watchlist, places, [as_of]
        )
        return self.named(wide_df, BY_REGION)

    def read_handoff(self, spark: SparkSession, path: str, layout: Layout) -> DataFrame:
        """Read CSV files with these keywords in their header, casting rows to the stored types.

        A file or value that cannot be loaded fails the job, with the reason in the error.
        """
        chunk_index = explode(
            sequence(lit(0), lit(len(self._parts()) - 1).cast("bigint"))
        )
        files = read_whole_text_files(spark, path).select(
            "*", chunk_index.alias("watchlist_id"), lit(layout.dataset).alias("kind")
        )
        rows = handoff.extract_file_rows(
            handoff.validate_files(files, self.as_watchlist(spark)), layout
        )
        validated = checkpoint_frame(conform_types(rows, layout, strict=True))
        return self.named(validated.filter("is_row"), layout, "file_id", "record_no")

    def named(self, wide_df: DataFrame, layout: Layout, *id_columns: str) -> DataFrame:
        """Pivot wide rows for :meth:`as_watchlist` to one column named after each keyword.

        Spaces become underscores. Chunks of a long list merge on their labels and ``id_columns``.
        """
        score_names = {
            (chunk_index, column): keyword.replace(" ", "_")
            for chunk_index, keywords in enumerate(self._parts())
            for column, keyword in zip(SCORE_COLUMNS, keywords)
        }
        score_exprs = {
            f"{column}_{chunk_index}": when(
                col("watchlist_id") == chunk_index, col(column)
            )
            for chunk_index, column in score_names
        }
        pivoted = wide_df.groupBy(*id_columns, *layout.csv_names).agg(
            *(F.max(score).alias(name) for name, score in score_exprs.items())
        )
        column_mapping = {}
        for column in layout.columns:
            if column in layout.csv_names:
                column_mapping[column] = layout.csv_names[column].lower()
            elif column == SCORE_COLUMNS[0]:
                column_mapping.update(zip(score_exprs, score_names.values()))
        return map_columns(pivoted, column_mapping)

    def _parts(self) -> list[Sequence[str]]:
        size = len(SCORE_COLUMNS)
        return [
            self.keywords[start : start + size]
            for start in range(0, len(self.keywords), size)
        ]

    def _in_scope(self, searches: DataFrame) -> DataFrame:
        return filter_scope(searches, self.geo, self.category)
