from __future__ import annotations

import os
from pathlib import Path
from uuid import uuid4

import pytest
from pyspark.sql import SparkSession

from ledgercheck.session import build_session
from ledgercheck.sinks import ResultStore
from tests.samples import RandomDataGenerator, write_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory) -> SparkSession:
    spark_dir = tmp_path_factory.mktemp("spark")
    settings = {
        "spark.driver.memory": "4g",
        "spark.driver.extraJavaOptions": f"-Dderby.system.home={spark_dir}",
        "spark.sql.shuffle.partitions": "8",
        # Fail on implicit Cartesian products.
        "spark.sql.crossJoin.enabled": "false",
        # This time zone has DST transitions at midnight, which must not affect any result.
        "spark.sql.session.timeZone": "America/Asuncion",
        "spark.sql.warehouse.dir": str(spark_dir / "warehouse"),
        "spark.ui.showConsoleProgress": "false",
    }
    session = build_session("local[*]", settings)
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture
def configure(spark):
    """Override session settings for the duration of one test."""
    original_settings = {}

    def override_settings(settings: dict[str, str]) -> None:
        for key, value in settings.items():
            original_settings.setdefault(key, spark.conf.get(key))
            spark.conf.set(key, value)

    yield override_settings
    for key, value in original_settings.items():
        spark.conf.set(key, value)


@pytest.fixture
def many_partitions(configure) -> None:
    """Disable partition coalescing so small inputs span multiple partitions, as large ones do."""
    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})


@pytest.fixture
def stages_of(spark):
    """Call a function and return the metrics of the Spark stages it ran."""
    sc = spark.sparkContext

    def collect_stage_metrics(action) -> list:
        tag, jvm_sc = uuid4().hex, sc._jsc.sc()
        sc.addJobTag(tag)
        try:
            action()
        finally:
            sc.removeJobTag(tag)
        jvm_sc.listenerBus().waitUntilEmpty()
        jobs = map(
            sc.statusTracker().getJobInfo, jvm_sc.statusTracker().getJobIdsForTag(tag)
        )
        stage_ids = {stage_id for job in jobs for stage_id in job.stageIds}
        return [
            jvm_sc.statusStore().lastStageAttempt(stage_id) for stage_id in stage_ids
        ]

    return collect_stage_metrics


@pytest.fixture
def rows_read(stages_of):
    """Call a function and return the number of input rows its Spark jobs scanned."""
    return lambda action: sum(stage.inputRecords() for stage in stages_of(action))


@pytest.fixture(scope="session")
def data() -> Path:
    """The folder that holds the extracts sf0.001, sf0.01 and sf0.1."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.exit(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1"
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def extract(data) -> str:
    return str(data / "sf0.01")


@pytest.fixture(scope="session")
def large_extract(data) -> str:
    return str(data / "sf0.1")


@pytest.fixture(scope="session")
def messy(spark, tmp_path_factory) -> str:
    return write_tables(
        tmp_path_factory.mktemp("messy"), **RandomDataGenerator(seed=2).tables()
    )


@pytest.fixture(scope="session")
def empty(spark, tmp_path_factory) -> str:
    return write_tables(tmp_path_factory.mktemp("empty"))


@pytest.fixture
def source(spark, tmp_path_factory):
    """Write the given rows as source tables in a temporary directory."""
    return lambda **tables: write_tables(tmp_path_factory.mktemp("source"), **tables)


@pytest.fixture
def output(tmp_path) -> str:
    return str(tmp_path / "output")


@pytest.fixture
def store(spark, output) -> ResultStore:
    return ResultStore(spark, output)


@pytest.fixture
def published(spark, output):
    """Read a committed table through a new ``ResultStore``, as a later run would."""
    return lambda table, *partitions: ResultStore(spark, output).read(
        table, partitions or None
    )
