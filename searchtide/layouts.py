"""Columns, keys, widths and physical layout of the by-date and by-region history tables."""

from collections.abc import Collection, Mapping
from dataclasses import dataclass
from functools import reduce
from operator import and_, or_

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_set,
    lit,
    nullif,
    regexp_extract,
)

from searchtide.functions.dates import MONTH_LABELS
from searchtide.sources.inputs import SCHEMAS

_MONTH_PATTERN = rf"\A(?:[0-9]{{4}}-(?:0[1-9]|1[0-2])|{'|'.join(MONTH_LABELS)})"
_FALLBACK_MONTH = "other"


@dataclass(frozen=True)
class Layout:
    """Metadata needed to load a history table.

    Attributes:
        dataset: ``date`` or ``region``.
        text_keys: The columns that, with ``watchlist_id``, form the upsert key.
        widths: The maximum length, in characters, of each text column on load.
        csv_names: The header name of each text column in a hand-off file.
        dist_key: The distribution key for a clustered copy.
        time_key: The date or month column; it is also the sort key.
    """

    dataset: str
    text_keys: tuple[str, ...]
    widths: Mapping[str, int]
    csv_names: Mapping[str, str]
    dist_key: str
    time_key: str

    @property
    def table(self) -> str:
        """The name of the history table."""
        return f"{self.dataset}_history"

    @property
    def schema(self) -> str:
        """The DDL schema of the history table."""
        return SCHEMAS[self.table]

    @property
    def batch_table(self) -> str:
        """The name of the input table of landed wide batches."""
        return f"{self.dataset}_batches"

    @property
    def handoff_schema(self) -> str:
        """The DDL schema of the data passed from the extract task to the load task."""
        return SCHEMAS[self.batch_table].removeprefix("batch_id bigint, ")

    @property
    def columns(self) -> list[str]:
        """The names of the stored columns, in order."""
        return [definition.split()[0] for definition in self.schema.split(",")]

    @property
    def keys(self) -> list[str]:
        """The columns of the composite key."""
        return ["watchlist_id", *self.text_keys]

    def has_key(self) -> Column:
        """Check whether all of a row's text key columns are non-null."""
        return reduce(and_, (col(name).isNotNull() for name in self.text_keys))

    def partitions(self) -> dict[str, Column]:
        """Return the month partition expression; ``other`` if the time key has no valid month.

        It is derived from the key, so a load finds all rows to replace in its own partitions.
        """
        month = nullif(regexp_extract(self.time_key, _MONTH_PATTERN, 0), lit(""))
        return {"month": coalesce(month, lit(_FALLBACK_MONTH))}

    def months(self) -> Column:
        """Aggregate the distinct month partitions; the result size is bounded by the calendar."""
        return collect_set(self.partitions()["month"])

    def in_months(self, months: Collection[str]) -> Column:
        """Build a database pushdown predicate that keeps at least the rows in these months."""
        if _FALLBACK_MONTH in months:
            return lit(True)
        return reduce(or_, map(col(self.time_key).startswith, months), lit(False))


BY_DATE = Layout(
    dataset="date",
    text_keys=("score_date",),
    widths={"score_date": 10},
    csv_names={"score_date": "date"},
    dist_key="score_date",
    time_key="score_date",
)

BY_REGION = Layout(
    dataset="region",
    text_keys=("geocode", "mes"),
    widths={"geoname": 50, "geocode": 4, "mes": 20},
    csv_names={"geoname": "geoName", "geocode": "geoCode", "mes": "Mes"},
    dist_key="geocode",
    time_key="mes",
)

LAYOUTS = (BY_DATE, BY_REGION)
