import os
from collections import defaultdict
from collections.abc import Iterator

import pytest
from pyspark.sql import SparkSession

from cartpath.plans.build import build_warehouse
from cartpath.plans.tables import Tables
from cartpath.session import start_session
from cartpath.sources.inputs import STORE_EVENTS, read_input
from cartpath.sources.scratch import CHECKPOINT_DIR_KEY
from cartpath.sources.store import Snapshot, TableStore
from tests import shops


@pytest.fixture(scope="session")
def spark(tmp_path_factory) -> Iterator[SparkSession]:
    settings = {
        "spark.driver.memory": "4g",
        CHECKPOINT_DIR_KEY: str(tmp_path_factory.mktemp("checkpoints")),
        "spark.sql.shuffle.partitions": "8",
        # This zone has a DST gap in the first hour of 6 October 2019, which exposes any use of local time.
        "spark.sql.session.timeZone": "America/Asuncion",
    }
    # Retry failed tasks, as a cluster would.
    session = start_session("local[*,2]", settings)
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture
def settings(spark):
    """Yield a function that overrides Spark session settings for one test."""
    original_conf = {}

    def set_conf(name: str, value: object) -> None:
        original_conf.setdefault(name, spark.conf.get(name))
        spark.conf.set(name, value)

    yield set_conf
    for name, value in original_conf.items():
        spark.conf.set(name, value)


@pytest.fixture
def as_on_a_cluster(settings) -> None:
    """Disable partition coalescing and auto-broadcast, so small tables span many partitions and joins shuffle."""
    settings("spark.sql.adaptive.coalescePartitions.enabled", False)
    settings("spark.sql.autoBroadcastJoinThreshold", -1)


@pytest.fixture
def days_read(monkeypatch) -> dict[str, set]:
    """Record which date partitions are read from each stored table."""
    partitions_read = defaultdict(set)
    original_read = Snapshot.read

    def read_spy(snapshot, table, days=None):
        if getattr(table, "day_column", None):
            partitions_read[table.name] |= (
                snapshot.days(table)
                if days is None
                else snapshot.days(table) & set(days)
            )
        return original_read(snapshot, table, days)

    monkeypatch.setattr(Snapshot, "read", read_spy)
    return partitions_read


@pytest.fixture(scope="session")
def sample_dir() -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.skip("TEST_DATA_DIR names no folder of samples")
    return f"{os.environ['TEST_DATA_DIR']}/sf0.01"


@pytest.fixture(scope="session")
def messy_dir(tmp_path_factory) -> str:
    return shops.write_edge_case_dataset(tmp_path_factory.mktemp("messy"))


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory) -> str:
    return shops.write_input_dataset(tmp_path_factory.mktemp("empty"))


@pytest.fixture(scope="session")
def sample_warehouse(spark, sample_dir) -> TableStore:
    """Build a shared warehouse from the sample data. Tests must not modify it."""
    store = TableStore.temporary(spark)
    build_warehouse(store, read_input(spark, sample_dir, STORE_EVENTS))
    return store


@pytest.fixture(scope="session")
def sample_tables(sample_warehouse) -> Tables:
    return Tables(stored=sample_warehouse.snapshot())


@pytest.fixture
def store(spark, tmp_path) -> TableStore:
    return TableStore(spark, tmp_path / "store")
