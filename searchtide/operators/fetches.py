"""Select which fetch of each keyword to use, and map it to its watchlist slots.

The scoring service returns one keyword per request. A *run* is a watchlist on a run date. A
keyword may be fetched more than once per run; the fetch with the highest id supersedes the others.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from searchtide.operators.skew import join_lookup
from searchtide.operators.upsert import keep_latest
from searchtide.operators.watchlists import get_used_slots

RUN_KEYS = ["watchlist_id", "as_of"]
FETCH_SERIES_KEYS = [*RUN_KEYS, "keyword"]


def latest_fetches(extracts: DataFrame) -> DataFrame:
    """Return the rows of each keyword's latest fetch in each run, including duplicates."""
    return keep_latest(extracts, FETCH_SERIES_KEYS, "fetch_id")


def get_first_fetches(extracts: DataFrame) -> DataFrame:
    """Return the rows of each keyword's first fetch in each run, ignoring re-fetches."""
    first_fetch_ids = extracts.groupBy(*FETCH_SERIES_KEYS).agg(
        F.min("fetch_id").alias("fetch_id")
    )
    return join_lookup(extracts, first_fetch_ids, first_fetch_ids.columns, "left_semi")


def get_latest_slot_fetches(
    extracts: DataFrame, watchlists: DataFrame, *slot_columns: str
) -> DataFrame:
    """Return the rows of the latest fetch for each run and used slot, including duplicates.

    Adds ``slot``, ``used_mask`` and any extra ``slot_columns`` from :func:`get_used_slots`. Slots
    are joined to fetch ids first, so the extract rows are joined only once. If ``watchlists``
    has an ``as_of`` column, with one row per run, only those runs are returned.
    """
    join_keys = (
        FETCH_SERIES_KEYS
        if "as_of" in watchlists.columns
        else ["watchlist_id", "keyword"]
    )
    slots = get_used_slots(watchlists).select(
        *join_keys, "slot", "used_mask", *slot_columns
    )
    latest_fetch_ids = extracts.groupBy(*FETCH_SERIES_KEYS).agg(
        F.max("fetch_id").alias("fetch_id")
    )
    slot_fetch_ids = latest_fetch_ids.join(slots, join_keys)
    return join_lookup(extracts, slot_fetch_ids, [*FETCH_SERIES_KEYS, "fetch_id"])


def is_complete_day() -> Column:
    """Return whether a fetched point is not flagged as a partial day; null counts as complete."""
    return ~col("is_partial").eqNullSafe(True)
