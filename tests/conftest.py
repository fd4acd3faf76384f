"""Shared fixtures: one Spark session for all tests, and small edge-case tables."""

from __future__ import annotations

import pytest
from pyspark.sql import SparkSession

from tests.odd_tables import write_edge_case_tables, write_header_only_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    work_dir = tmp_path_factory.mktemp("spark")
    session = (
        SparkSession.builder.master("local[*]")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.log.level", "ERROR")
        .config("spark.driver.memory", "4g")
        .config(
            "spark.driver.extraJavaOptions",
            f"-Dderby.stream.error.file={work_dir}/derby.log",
        )
        .config("spark.python.sql.dataFrameDebugging.enabled", "false")
        .config("spark.sql.codegen.cache.maxEntries", "5000")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.sql.warehouse.dir", f"{work_dir}/warehouse")
        # Use a time zone with daylight saving time, which must not affect any result.
        .config("spark.sql.session.timeZone", "America/New_York")
        .getOrCreate()
    )
    if not session.conf.get("spark.checkpoint.dir", None):
        session.sparkContext.setCheckpointDir(f"{work_dir}/checkpoints")
    return session


@pytest.fixture(scope="session")
def odd_dir(spark, tmp_path_factory):
    return write_edge_case_tables(tmp_path_factory.mktemp("odd"))


@pytest.fixture(scope="session")
def recordless_dir(spark, tmp_path_factory):
    return write_header_only_tables(tmp_path_factory.mktemp("recordless"))


@pytest.fixture(params=["broadcast", "shuffled"])
def either_join(request, spark):
    """Run a test once with broadcast lookup joins and once with shuffle joins."""
    if request.param == "shuffled":
        spark.conf.set("spark.tallyframe.broadcastLimitBytes", "0")
    yield
    spark.conf.unset("spark.tallyframe.broadcastLimitBytes")
