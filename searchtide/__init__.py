"""Search-interest tracking on Spark: score keywords by day and region, and keep history current."""

from searchtide.keyword_list import KeywordList
from searchtide.layouts import BY_DATE, BY_REGION
from searchtide.loading.loader import ParquetLoader, WarehouseLoader
from searchtide.session import build_session
from searchtide.sources.catalog import Namespace
from searchtide.sources.inputs import read_table, stream_table

__all__ = [
    "BY_DATE",
    "BY_REGION",
    "KeywordList",
    "Namespace",
    "ParquetLoader",
    "WarehouseLoader",
    "build_session",
    "read_table",
    "stream_table",
]
