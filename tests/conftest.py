import os
from collections import defaultdict
from pathlib import Path
from uuid import uuid4

import pytest
from pyspark.sql import SparkSession

from flightfold.session import build_session
from flightfold.storage.tables import Snapshot, partition_of
from tests import made_up


@pytest.fixture(scope="session")
def spark(tmp_path_factory) -> SparkSession:
    """Create a session in a DST time zone, since results must not depend on the time zone."""
    session = build_session(
        "local[*]",
        {
            "spark.sql.shuffle.partitions": "4",
            "spark.sql.session.timeZone": "America/New_York",
            "spark.ui.showConsoleProgress": "false",
            "spark.log.level": "ERROR",
        },
    )
    if not session.conf.get("spark.checkpoint.dir", None):
        session.sparkContext.setCheckpointDir(
            str(tmp_path_factory.mktemp("checkpoints"))
        )
    return session


@pytest.fixture(scope="session")
def scattered(spark) -> SparkSession:
    """Create a session that mimics large-table plans: no partition coalescing or auto-broadcast."""
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.shuffle.partitions", "7")
    return session


@pytest.fixture(scope="session")
def data_folder() -> Path:
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def sample(data_folder) -> str:
    return str(data_folder / "sf0.01")


@pytest.fixture(scope="session")
def odd(tmp_path_factory) -> str:
    """Write small synthetic tables with many nulls, ties, duplicates and boundary values."""
    return made_up.write_tables(
        tmp_path_factory.mktemp("odd"), **made_up.generate_edge_case_tables(seed=1)
    )


@pytest.fixture
def mounted(spark, tmp_path) -> str:
    """Mount ``tmp_path`` at a ViewFS URI that only Spark's Hadoop configuration can resolve."""
    mount_table = f"store{uuid4().hex}"
    link_key = f"fs.viewfs.mounttable.{mount_table}.link./data"
    spark._jsc.hadoopConfiguration().set(link_key, tmp_path.as_uri())
    return f"viewfs://{mount_table}/data"


@pytest.fixture
def opened(monkeypatch) -> dict[str, set]:
    """Record the partitions scanned for each table, using None for unpartitioned tables."""
    partitions = defaultdict(set)
    original_scan = Snapshot._scan

    def spy_scan(snapshot: Snapshot, name: str, folders: list[str]):
        partitions[name] |= set(map(partition_of, folders))
        return original_scan(snapshot, name, folders)

    monkeypatch.setattr(Snapshot, "_scan", spy_scan)
    return partitions
