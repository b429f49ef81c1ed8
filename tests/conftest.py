"""Shared fixtures: Spark sessions and test data directories."""

from __future__ import annotations

import os
from collections.abc import Callable, Iterator
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from notegauge.session import build_session
from tests import awkward
from tests.building import write_file, write_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory) -> Iterator[SparkSession]:
    """Local session in a time zone with DST; results must not depend on the session time zone."""
    settings = {
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("checkpoints")),
        "spark.log.level": "ERROR",
        "spark.sql.leafNodeDefaultParallelism": "3",
        "spark.sql.session.timeZone": "America/New_York",
        "spark.sql.shuffle.partitions": "4",
    }
    with build_session(os.cpu_count(), settings) as session:
        yield session


@pytest.fixture(scope="session")
def shuffling_spark(spark) -> SparkSession:
    """Session with auto-broadcast joins and partition coalescing off, to force large-data plans."""
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    return session


@pytest.fixture(scope="session")
def sample_dir() -> str:
    """Directory of the sample dataset with 20,000 encounters."""
    return str(Path(os.environ["TEST_DATA_DIR"], "sf0.01"))


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory) -> str:
    """Edge-case tables of up to a few hundred rows, with nulls, ties, duplicates and malformed text."""
    return write_tables(tmp_path_factory.mktemp("awkward"), **awkward.tables())


@pytest.fixture(scope="session")
def scattered_dir(tmp_path_factory) -> str:
    """Edge-case tables generated from a different seed, each split across three files."""
    data_dir = tmp_path_factory.mktemp("scattered")
    for name, rows in awkward.tables(seed=8).items():
        for part in range(3):
            write_file(
                data_dir / f"{name}.parquet" / f"{part}.parquet", name, rows[part::3]
            )
    return str(data_dir)


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory) -> str:
    """Directory in which every input table is empty."""
    return write_tables(tmp_path_factory.mktemp("empty"))


@pytest.fixture
def folder_of(tmp_path_factory) -> Callable[..., str]:
    """Factory that writes a data directory from rows keyed by table name; other tables are empty."""
    return lambda **tables: write_tables(tmp_path_factory.mktemp("tables"), **tables)
