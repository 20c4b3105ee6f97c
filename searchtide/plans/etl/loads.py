"""Load jobs. Each upserts one feed into a history table and returns the updated table.

An empty history table is seeded from the data folder. Every load's outcome, including the reason
for each rejection, is recorded in the audit table ``<history>_loads``.

With ``landed``, a job that scores searches reads them from the table that ``search_log_ingest``
maintains in the same namespace instead of from the raw log. With ``year_labels``, a by-region job
labels its rows like ``2023-08`` instead of ``Aug``, to avoid overwriting the same month of the
previous year. If a namespace is given, the run date defaults to today.
"""

from collections.abc import Sequence
from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, when

from searchtide.analytics.history import find_history_gaps
from searchtide.functions import dates
from searchtide.functions.scores import SCORE_COLUMNS
from searchtide.layouts import BY_DATE, BY_REGION, LAYOUTS, Layout
from searchtide.loading import backfill, feeds, ingest, maintenance, refresh, sync
from searchtide.loading.daily_run import Notifier, RetryPolicy, run_daily
from searchtide.loading.keyword_history import KeywordHistory
from searchtide.loading.loader import (
    ParquetLoader,
    WarehouseLoader,
    create_seeded_loader,
)
from searchtide.operators import daily, regional
from searchtide.operators.columns import union_histories, stamp_period
from searchtide.plans.defaults import (
    HISTORY_END,
    RUN_DATE,
    resolve_run_date,
    resolve_run_range,
)
from searchtide.sources.catalog import Namespace
from searchtide.sources.files import read_keyword_files
from searchtide.sources.inputs import read_table, read_tables
from searchtide.sources.warehouse import Warehouse, in_warehouse


def daily_run(
    spark: SparkSession,
    data_dir: str,
    *,
    run_dates: Sequence[date] | None = None,
    namespace: Namespace | None = None,
    warehouse: Warehouse | None = None,
    retry: RetryPolicy = RetryPolicy(),
    notify: Notifier | None = None,
    year_labels: bool = False,
) -> DataFrame:
    """Run the daily ETL: extract by region and by date, write CSV hand-offs and load both tables.

    By default every run that is new or has new fetches is processed. History is stored in
    ``warehouse`` if given, otherwise in ``namespace``. Hand-offs go to the namespace's folder.
    """
    namespace = namespace or Namespace.scratch(spark)
    by_region, by_date = (
        (
            WarehouseLoader(warehouse, layout)
            if warehouse
            else ParquetLoader(namespace, layout)
        )
        for layout in (BY_REGION, BY_DATE)
    )
    folder = namespace.path("handoff")
    run_daily(
        data_dir, folder, by_region, by_date, run_dates, retry, notify, year_labels
    )
    return union_histories(by_date.read(), by_region.read())


def date_history_refresh(
    spark: SparkSession, data_dir: str, *, namespace: Namespace | None = None
) -> DataFrame:
    """Align the fetched daily series and upsert them into the by-date history."""
    return _refresh(spark, data_dir, namespace, refresh.DATE_EXTRACT)


def region_history_refresh(
    spark: SparkSession,
    data_dir: str,
    *,
    year_labels: bool = False,
    namespace: Namespace | None = None,
) -> DataFrame:
    """Align the fetched regional breakdowns and replace their month in the by-region history."""
    return _refresh(spark, data_dir, namespace, refresh.region_extract(year_labels))


def late_fetch_corrections(
    spark: SparkSession, data_dir: str, *, namespace: Namespace | None = None
) -> DataFrame:
    """Correct the by-date history for refetched keywords and return the changed rows.

    A run that was never loaded is first loaded from its initial fetches, so that ``row_change``
    reflects only the later fetches.
    """
    extracts, watchlists = read_tables(spark, data_dir, "series_extracts", "watchlists")
    loader = _create_seeded_loader(spark, data_dir, namespace, BY_DATE)
    refresh.load_initial_fetches(loader, extracts, watchlists)
    return refresh.apply_date_corrections(loader, extracts, watchlists)


def date_csv_load(
    spark: SparkSession,
    data_dir: str,
    *,
    folder: str | None = None,
    namespace: Namespace | None = None,
) -> DataFrame:
    """Load by-date CSV hand-offs, or the files in ``folder``, mapping keyword columns by name."""
    return _load_files(spark, data_dir, folder, namespace, BY_DATE)


def region_csv_load(
    spark: SparkSession,
    data_dir: str,
    *,
    folder: str | None = None,
    namespace: Namespace | None = None,
) -> DataFrame:
    """Load by-region CSV hand-offs, or the files in ``folder``, mapping keyword columns by name."""
    return _load_files(spark, data_dir, folder, namespace, BY_REGION)


def daily_interest_load(
    spark: SparkSession,
    data_dir: str,
    *,
    as_of: date | None = None,
    landed: bool = False,
    namespace: Namespace | None = None,
) -> DataFrame:
    """Score every watchlist by day from the raw log and load the result into history."""
    searches = _read_searches(spark, data_dir, namespace, landed)
    as_of = resolve_run_date(as_of, namespace, RUN_DATE)
    batch = daily.daily_interest(
        searches, read_table(spark, data_dir, "watchlists"), as_of
    )
    return _load(spark, data_dir, namespace, BY_DATE, feeds.log_feed(batch))


def regional_interest_load(
    spark: SparkSession,
    data_dir: str,
    *,
    as_of: date | None = None,
    landed: bool = False,
    year_labels: bool = False,
    namespace: Namespace | None = None,
) -> DataFrame:
    """Score every watchlist by region from the raw log and load the result into history."""
    searches = _read_searches(spark, data_dir, namespace, landed)
    watchlists, places = read_tables(spark, data_dir, "watchlists", "places")
    runs = [resolve_run_date(as_of, namespace, RUN_DATE)]
    batch = regional.regional_interest(
        searches, watchlists, places, runs, year_labels=year_labels
    )
    return _load(spark, data_dir, namespace, BY_REGION, feeds.log_feed(batch))


def long_list_run(
    spark: SparkSession,
    data_dir: str,
    *,
    as_of: date | None = None,
    landed: bool = False,
    year_labels: bool = False,
    namespace: Namespace | None = None,
) -> DataFrame:
    """Score watchlists of any length by day and by region, into a history keyed by keyword."""
    searches = _read_searches(spark, data_dir, namespace, landed)
    tables = read_tables(spark, data_dir, "watchlists", "places")
    history = KeywordHistory(namespace or Namespace.scratch(spark))
    history.run(
        searches, *tables, resolve_run_date(as_of, namespace, RUN_DATE), year_labels
    )
    return history.table.read()


def upsert_by_date(
    spark: SparkSession, data_dir: str, *, namespace: Namespace | None = None
) -> DataFrame:
    """Upsert the landed by-date batches into Parquet history in arrival order."""
    feed = feeds.batch_feed(read_table(spark, data_dir, "date_batches"))
    return _load(spark, data_dir, namespace, BY_DATE, feed)


def upsert_by_region(
    spark: SparkSession, data_dir: str, *, namespace: Namespace | None = None
) -> DataFrame:
    """Upsert the landed by-region batches into Parquet history in arrival order."""
    feed = feeds.batch_feed(read_table(spark, data_dir, "region_batches"))
    return _load(spark, data_dir, namespace, BY_REGION, feed)


def warehouse_date_load(
    spark: SparkSession, data_dir: str, *, warehouse: Warehouse | None = None
) -> DataFrame:
    """Load the landed by-date batches into a SQL warehouse, in one transaction."""
    return _load_warehouse(spark, data_dir, warehouse, BY_DATE)


def warehouse_region_load(
    spark: SparkSession, data_dir: str, *, warehouse: Warehouse | None = None
) -> DataFrame:
    """Load the landed by-region batches into a SQL warehouse, in one transaction."""
    return _load_warehouse(spark, data_dir, warehouse, BY_REGION)


def warehouse_history_sync(
    spark: SparkSession,
    data_dir: str,
    *,
    warehouse: Warehouse | None = None,
    namespace: Namespace | None = None,
) -> DataFrame:
    """Sync existing warehouse tables with the landed batches, writing only the differences.

    Both tables are updated in one transaction. Excluded batches and rows are recorded, with the
    reason, in the namespace's ``<history>_set_aside`` table.
    """
    namespace = namespace or Namespace.scratch(spark)

    def stage(database: Warehouse, layout: Layout) -> sync.Sync:
        history, batches = read_tables(
            spark, data_dir, layout.table, layout.batch_table
        )
        table = sync.plain_history(database, layout, history)
        staged = sync.stage_differences(table, batches, layout)
        namespace.save(f"{layout.table}_set_aside", staged.set_aside)
        return staged

    def reconcile(database: Warehouse) -> DataFrame:
        by_date, by_region = (stage(database, layout) for layout in LAYOUTS)
        database.transaction(
            by_date.table.publish_statements() + by_region.table.publish_statements()
        )
        return union_histories(by_date.read(), by_region.read(), "sync_action")

    return in_warehouse(spark, warehouse, reconcile)


def interrupted_load_restart(
    spark: SparkSession, data_dir: str, *, namespace: Namespace | None = None
) -> DataFrame:
    """Simulate failure recovery by interrupting a by-date load after staging and restarting it.

    The two loaders share only the stored tables. ``loaded_by`` identifies the batch that loaded
    each row.
    """
    namespace = namespace or Namespace.scratch(spark)
    history, batches = read_tables(spark, data_dir, "date_history", "date_batches")

    interrupted = ParquetLoader(namespace, BY_DATE)
    interrupted.seed(history)
    interrupted.stage(feeds.batch_feed(batches))

    restarted = ParquetLoader(namespace, BY_DATE)
    restarted.load(feeds.batch_feed(batches))
    return restarted.read_sourced().select(
        *BY_DATE.columns, col("load_id").alias("loaded_by")
    )


def region_upsert_by_year_month(
    spark: SparkSession,
    data_dir: str,
    *,
    history_end: date = HISTORY_END,
    namespace: Namespace | None = None,
) -> DataFrame:
    """Upsert by-region history with ``yyyy-MM`` labels so months do not collide across years."""
    history, batches = read_tables(spark, data_dir, "region_history", "region_batches")
    namespace = namespace or Namespace.scratch(spark)
    loader = ParquetLoader(namespace, BY_REGION, "region_history_by_year_month")
    loader.seed(maintenance.relabel_months(history, history_end))
    loader.load(feeds.batch_feed(stamp_period(batches, label=dates.year_month)))
    return loader.read()


def date_backfill(
    spark: SparkSession,
    data_dir: str,
    *,
    first_run: date | None = None,
    last_run: date | None = None,
    landed: bool = False,
    namespace: Namespace | None = None,
) -> DataFrame:
    """Backfill a range of daily by-date runs, with the same result as running them sequentially.

    Returns only the history rows written by a run. Without a namespace, history starts empty.
    """
    searches = _read_searches(spark, data_dir, namespace, landed)
    watchlists = read_table(spark, data_dir, "watchlists")
    loader = _create_backfill_loader(spark, data_dir, namespace, BY_DATE)
    run_range = resolve_run_range(first_run, last_run, namespace)
    backfill.backfill_dates(loader, searches, watchlists, *run_range)
    return _read_run_rows(loader).select(*BY_DATE.keys, "as_of", *SCORE_COLUMNS)


def region_backfill(
    spark: SparkSession,
    data_dir: str,
    *,
    first_run: date | None = None,
    last_run: date | None = None,
    landed: bool = False,
    year_labels: bool = False,
    namespace: Namespace | None = None,
) -> DataFrame:
    """Backfill a range of daily by-region runs, keeping the latest snapshot of each month.

    Returns only the history rows written by a run. Without a namespace, history starts empty.
    """
    searches = _read_searches(spark, data_dir, namespace, landed)
    tables = read_tables(spark, data_dir, "watchlists", "places")
    loader = _create_backfill_loader(spark, data_dir, namespace, BY_REGION)
    run_range = resolve_run_range(first_run, last_run, namespace)
    backfill.backfill_regions(loader, searches, *tables, *run_range, year_labels)
    return _read_run_rows(loader).select(*BY_REGION.columns, "as_of")


def shared_history_catch_up(
    spark: SparkSession,
    data_dir: str,
    *,
    first_run: date | None = None,
    last_run: date | None = None,
    landed: bool = False,
    namespace: Namespace | None = None,
) -> DataFrame:
    """Load the landed by-date runs and backfill missed or rejected runs from the log.

    ``source`` is ``landed`` or ``log`` for rows written by a run, and ``stored`` otherwise. Days
    that are still missing afterwards are recorded in the table ``date_history_gaps``.
    """
    searches = _read_searches(spark, data_dir, namespace, landed)
    tables = read_tables(spark, data_dir, "watchlists", "date_batches")
    loader = _create_seeded_loader(spark, data_dir, namespace, BY_DATE)
    first_run, last_run = resolve_run_range(
        first_run, last_run, namespace, HISTORY_END + timedelta(1)
    )
    backfill.catch_up(loader, searches, *tables, first_run, last_run)
    loader.history.namespace.save(
        "date_history_gaps", find_history_gaps(loader.read(), last_run)
    )
    source = (
        when(col("as_of").isNull(), "stored")
        .when(col("feed") == feeds.LOG, "log")
        .otherwise("landed")
    )
    return loader.read_sourced().select(
        *BY_DATE.columns, "as_of", source.alias("source")
    )


def _read_searches(
    spark: SparkSession, data_dir: str, namespace: Namespace | None, landed: bool
) -> DataFrame:
    if not landed:
        return read_table(spark, data_dir, "searches")
    if namespace is None:
        raise ValueError("name the namespace in which the searches were landed")
    return ingest.read_landed_searches(namespace)


def _create_seeded_loader(
    spark: SparkSession, data_dir: str, namespace: Namespace | None, layout: Layout
) -> ParquetLoader:
    return create_seeded_loader(namespace or Namespace.scratch(spark), data_dir, layout)


def _create_backfill_loader(
    spark: SparkSession, data_dir: str, namespace: Namespace | None, layout: Layout
) -> ParquetLoader:
    if namespace is None:
        return ParquetLoader(Namespace.scratch(spark), layout)
    return create_seeded_loader(namespace, data_dir, layout)


def _read_run_rows(loader: ParquetLoader) -> DataFrame:
    return loader.read_sourced().filter(col("as_of").isNotNull())


def _load(
    spark: SparkSession,
    data_dir: str,
    namespace: Namespace | None,
    layout: Layout,
    feed: feeds.Feed,
) -> DataFrame:
    loader = _create_seeded_loader(spark, data_dir, namespace, layout)
    loader.load(feed)
    return loader.read()


def _refresh(
    spark: SparkSession,
    data_dir: str,
    namespace: Namespace | None,
    spec: refresh.ExtractSpec,
) -> DataFrame:
    loader = _create_seeded_loader(spark, data_dir, namespace, spec.layout)
    spec.refresh(loader, *read_tables(spark, data_dir, spec.source, "watchlists"))
    return loader.read()


def _load_files(
    spark: SparkSession,
    data_dir: str,
    folder: str | None,
    namespace: Namespace | None,
    layout: Layout,
) -> DataFrame:
    if folder:
        files = read_keyword_files(spark, folder)
    else:
        files = read_table(spark, data_dir, "handoff_files")
    feed = feeds.file_feed(files, read_table(spark, data_dir, "watchlists"), layout)
    return _load(spark, data_dir, namespace, layout, feed)


def _load_warehouse(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None, layout: Layout
) -> DataFrame:
    def load(database: Warehouse) -> DataFrame:
        loader = WarehouseLoader(database, layout)
        loader.seed(read_table(spark, data_dir, layout.table))
        loader.load(feeds.batch_feed(read_table(spark, data_dir, layout.batch_table)))
        return loader.read()

    return in_warehouse(spark, warehouse, load)
