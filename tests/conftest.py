"""Fixtures: a shared Spark session, the sample tables, and a copy with edge-case rows added."""

import os
import uuid
from pathlib import Path

import pytest
from hypothesis import HealthCheck, Phase, settings

from searchtide import Namespace, build_session
from tests.odd_tables import write_edge_case_tables

# Every example runs Spark jobs, so use few examples that each cover many cases.
settings.register_profile(
    "spark",
    max_examples=10,
    deadline=None,
    derandomize=True,
    database=None,
    phases=[Phase.explicit, Phase.generate],
    suppress_health_check=list(HealthCheck),
)
settings.load_profile("spark")


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    spark_conf = {
        "spark.driver.memory": "6g",
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.maxMetadataStringLength": "1000",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("checkpoints")),
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        # Exposes time zone dependence: far from UTC, with a midnight DST shift in the data's range.
        "spark.sql.session.timeZone": "America/Santiago",
    }
    # Start in another directory so that, as on a cluster, Python workers cannot import the package.
    with pytest.MonkeyPatch.context() as patch:
        patch.chdir(tmp_path_factory.mktemp("elsewhere"))
        session = build_session("local[*]", spark_conf)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def sample_root():
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def sample_dir(sample_root):
    return str(sample_root / "sf0.01")


@pytest.fixture(scope="session")
def odd_dir(sample_root, tmp_path_factory):
    data_dir = tmp_path_factory.mktemp("odd_tables")
    write_edge_case_tables(sample_root / "sf0.001", data_dir)
    return str(data_dir)


@pytest.fixture
def namespace(spark, tmp_path):
    return Namespace(
        spark, f"test_{uuid.uuid4().hex}", str(tmp_path / "the team's tables")
    )
