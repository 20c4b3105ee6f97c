"""Export and restore history as CSV files, one per dataset and watchlist, with keyword headers.

The files can be opened in a spreadsheet and remain valid after a watchlist's slots change.
"""

from pyspark.sql import DataFrame

from searchtide.layouts import LAYOUTS, Layout
from searchtide.loading.feeds import file_feed
from searchtide.loading.loader import ParquetLoader
from searchtide.operators.handoff import to_csv_lines
from searchtide.session import checkpoint_frame
from searchtide.sources.catalog import Namespace
from searchtide.sources.files import read_keyword_files, write_keyword_files


def export_history(
    history: DataFrame, watchlists: DataFrame, layout: Layout, folder: str
) -> None:
    """Write one CSV file per existing watchlist, directly from the executors."""
    write_keyword_files(
        to_csv_lines(history, watchlists, layout), folder, layout.dataset
    )


def restore_histories(
    folder: str, watchlists: DataFrame, namespace: Namespace
) -> list[DataFrame]:
    """Load a folder's CSV files into the by-date and by-region history tables and return both."""
    # Checkpoint because a salted join scans its input twice, and opening files dominates each scan.
    files = checkpoint_frame(read_keyword_files(namespace.spark, folder))
    loaders = [ParquetLoader(namespace, layout) for layout in LAYOUTS]
    for loader in loaders:
        loader.load(file_feed(files, watchlists, loader.layout))
    return [loader.read() for loader in loaders]
