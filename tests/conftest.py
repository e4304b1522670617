from __future__ import annotations

import os
import shutil
from collections.abc import Callable, Iterator
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from clientmart.cli import main
from clientmart.queries.context import DEFAULT_SETTINGS, build_scratch_warehouse
from clientmart.session import create_session_builder
from clientmart.sources.warehouse import Warehouse
from tests.support.messy import write_messy_inputs
from tests.support.small_warehouse import (
    FIRST_DELIVERY,
    RUN_TIME_ARGS,
    write_delivery_files,
)

JVM_OPTIONS = "-XX:+UseParallelGC -XX:ReservedCodeCacheSize=512m -Djdk.lang.Process.launchMechanism=vfork"


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> SparkSession:
    session = (
        create_session_builder("clientmart-tests")
        .master("local[*]")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.driver.memory", "8g")
        # The tests compile thousands of plans and write thousands of tiny folders, and each folder spawns a subprocess.
        .config("spark.driver.extraJavaOptions", JVM_OPTIONS)
        .config(
            "spark.hadoop.mapreduce.fileoutputcommitter.marksuccessfuljobs", "false"
        )
        .config("spark.checkpoint.dir", str(tmp_path_factory.mktemp("shared")))
        .config("spark.sql.warehouse.dir", str(tmp_path_factory.mktemp("databases")))
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.artifact.isolation.enabled", "false")
        # Use a zone far from UTC and with daylight saving to expose any dependence on the session time zone.
        .config("spark.sql.session.timeZone", "America/St_Johns")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def generated_dir() -> Path:
    """Directory of realistic synthetic input tables."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail("Set TEST_DATA_DIR to the folder that holds sf0.01.", pytrace=False)
    return Path(os.environ["TEST_DATA_DIR"]) / "sf0.01"


@pytest.fixture(scope="session")
def published(spark: SparkSession, generated_dir: Path) -> Warehouse:
    """A warehouse built from the generated tables. Tests must treat it as read-only."""
    return build_scratch_warehouse(spark, str(generated_dir), DEFAULT_SETTINGS)


@pytest.fixture(scope="session")
def messy_dir(tmp_path_factory: pytest.TempPathFactory) -> Path:
    """Directory of small input tables with many duplicates, ties and invalid values."""
    return write_messy_inputs(tmp_path_factory.mktemp("messy"))


@pytest.fixture(scope="session")
def home(spark, tmp_path_factory):
    """Directory containing the first delivery and the warehouse built from it."""
    folder = tmp_path_factory.mktemp("first-run")
    path_args = [
        "--input",
        write_delivery_files(folder / "inbox", FIRST_DELIVERY),
        "--warehouse",
        str(folder / "warehouse"),
    ]
    assert main(["run", *path_args, "--job", "bootstrap", *RUN_TIME_ARGS], spark) == 0
    return folder


@pytest.fixture
def warehouse(spark, home, tmp_path):
    """A per-test copy of the built warehouse that is safe to modify."""
    return Warehouse(spark, shutil.copytree(home / "warehouse", tmp_path / "warehouse"))


@pytest.fixture
def configure(spark: SparkSession) -> Iterator[Callable[[dict[str, object]], None]]:
    """Override Spark session settings for the duration of one test."""
    original_conf: dict[str, str | None] = {}

    def override_conf(settings: dict[str, object]) -> None:
        for name, value in settings.items():
            original_conf.setdefault(name, spark.conf.get(name, None))
            spark.conf.set(name, str(value))

    yield override_conf
    for name, value in original_conf.items():
        if value is None:
            spark.conf.unset(name)
        else:
            spark.conf.set(name, value)
