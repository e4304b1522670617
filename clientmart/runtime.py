"""Spark runtime utilities: shared scratch storage, write metrics and concurrent actions."""

from __future__ import annotations

import math
import re
import tempfile
import threading
import uuid
from collections.abc import Callable, Iterable
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass
from functools import cache, lru_cache, partial
from typing import Any, TypeVar

from pyspark import inheritable_thread_target
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, Observation, SparkSession

from clientmart.functions.sql import aliased_columns
from clientmart.sources.files import Folder, TemporaryFolder

Item = TypeVar("Item")
Result = TypeVar("Result")

OBSERVATION_WAIT_SECONDS = 60
TASK_BYTES_SETTING = "spark.clientmart.taskBytes"

_MAX_CONCURRENT_ACTIONS = 16
# Parquet dictionary-encodes the source file name and hash. In memory they repeat per row, so bronze expands up to 50x.
_DEFAULT_TASK_BYTES = 8 * 2**20
_MIN_TASKS = 4
_MAX_TASKS = 2**14


@cache
def _get_local_scratch_root() -> str:
    return tempfile.mkdtemp(prefix="clientmart-")


def create_scratch_folder(spark: SparkSession) -> TemporaryFolder:
    """Create a scratch folder that all executors can access and that is deleted on application exit.

    The folder is created under ``spark.checkpoint.dir``, which is optional only in local mode.
    """
    sc = spark.sparkContext
    scratch_root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not scratch_root:
        if not re.fullmatch(r"local(\[.*])?", sc.master):
            raise RuntimeError(
                "Set spark.checkpoint.dir to a folder that all executors share."
            )
        scratch_root = _get_local_scratch_root()
    return Folder(spark, scratch_root).new_temporary_child(
        f"clientmart-{uuid.uuid4().hex}"
    )


def materialize(rows: DataFrame, scratch_folder: Folder | None = None) -> DataFrame:
    """Write ``rows`` to shared scratch storage and read it back, so that a reused result is computed only once.

    Unlike caching, this survives executor loss, truncates the lineage, lets each reader
    prune columns and gives the optimizer accurate size statistics.
    """
    spark = rows.sparkSession
    path = f"{(scratch_folder or create_scratch_folder(spark)).path}/{uuid.uuid4().hex}"
    rows.write.parquet(path)
    return spark.read.schema(rows.schema).parquet(path)


def get_observed_metrics(observation: Observation) -> dict[str, Any]:
    """Return the observed metrics of a completed action, or an empty dict on timeout.

    Metrics are delivered by a listener event that may be dropped under heavy load, leaving ``get`` blocked forever.
    """
    metrics: dict[str, Any] = {}
    fetch_thread = threading.Thread(
        target=lambda: metrics.update(observation.get), daemon=True
    )
    fetch_thread.start()
    fetch_thread.join(OBSERVATION_WAIT_SECONDS)
    return dict(metrics)


class MetricsObserver:
    """Collects the row count and any SQL ``aggregates`` while ``rows`` is written, without an extra pass."""

    def __init__(self, rows: DataFrame, **aggregates: str):
        self._observation = Observation()
        self._figures = aliased_columns(row_count="count(*)", **aggregates)
        self.rows = rows.observe(self._observation, *self._figures)

    def figures(self, read_output: Callable[[], DataFrame]) -> dict[str, Any]:
        """Return the metrics after the write, recomputing them from ``read_output()`` if the observation was lost."""
        return (
            get_observed_metrics(self._observation)
            or read_output().agg(*self._figures).first().asDict()
        )


@dataclass(frozen=True)
class MaterializedResult:
    """A materialized DataFrame and the metrics observed while writing it."""

    rows: DataFrame
    observed: dict[str, Any]

    @property
    def row_count(self) -> int:
        """The number of rows written."""
        return self.observed["row_count"]


def materialize_with_metrics(
    rows: DataFrame, scratch_folder: Folder | None = None, **aggregates: str
) -> MaterializedResult:
    """Materialize ``rows`` and collect the row count and any SQL ``aggregates`` during the write."""
    observer = MetricsObserver(rows, **aggregates)
    materialized_df = materialize(observer.rows, scratch_folder)
    return MaterializedResult(
        materialized_df, observer.figures(lambda: materialized_df)
    )


def input_bytes(rows: DataFrame) -> int:
    """Return the size in bytes of the largest file relation in the query plan, based on Spark's file listing."""
    leaves = rows._jdf.queryExecution().analyzed().collectLeaves()
    scans = (
        leaf
        for leaf in map(leaves.apply, range(leaves.size()))
        if leaf.nodeName() == "LogicalRelation"
    )
    return max((scan.relation().sizeInBytes() for scan in scans), default=0)


def clone_session(spark: SparkSession, settings: dict[str, object]) -> SparkSession:
    """Clone the session's config and apply ``settings`` as overrides, without affecting queries in other threads."""
    session = spark.newSession()
    inherited_conf = spark.conf.getAll.items() - session.conf.getAll.items()
    for key, value in inherited_conf:
        try:
            session.conf.set(key, value)
        except AnalysisException as error:
            # A builder can leave application-level configs on a running session. Other sessions cannot set them.
            if error.getCondition() != "CANNOT_MODIFY_CONFIG":
                raise
    for key, value in settings.items():
        session.conf.set(key, str(value))
    return session


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the initial number of shuffle partitions, before AQE coalesces small ones."""
    default_partitions = spark.conf.get("spark.sql.shuffle.partitions")
    return int(
        spark.conf.get(
            "spark.sql.adaptive.coalescePartitions.initialPartitionNum",
            default_partitions,
        )
    )


def _parse_byte_size(size: str) -> int:
    number, unit = re.fullmatch(r"(-?\d+)([kmgtp]?)b?", size.strip().lower()).groups()
    return int(number) * 1024 ** " kmgtp".index(unit or " ")


def _get_task_bytes(spark: SparkSession) -> int:
    return _parse_byte_size(
        spark.conf.get(TASK_BYTES_SETTING, str(_DEFAULT_TASK_BYTES))
    )


def is_large(rows: DataFrame) -> bool:
    """Return whether the input exceeds the target task size, making an extra pass to avoid a shuffle worthwhile."""
    return input_bytes(rows) > _get_task_bytes(rows.sparkSession)


def has_task_size_limit(rows: DataFrame) -> bool:
    """Return whether the input is large and its session keeps input partitions within the target task size."""
    spark = rows.sparkSession
    return _parse_byte_size(
        spark.conf.get("spark.sql.files.maxPartitionBytes")
    ) <= _get_task_bytes(spark) and is_large(rows)


@lru_cache(maxsize=8)
def _get_cached_session(
    spark: SparkSession, settings: frozenset[tuple[str, str]]
) -> SparkSession:
    """Reuse one session per configuration, because executors recompile generated code for each session."""
    overrides = settings - set(spark.conf.getAll.items())
    return clone_session(spark, dict(overrides)) if overrides else spark


def get_session_for_input_size(spark: SparkSession, size_bytes: int) -> SparkSession:
    """Return a session tuned for ``size_bytes`` of Parquet: more tasks rather than larger ones, and low disk usage.

    Small inputs use the given session. Existing lower limits and an explicitly configured codec are preserved.
    """
    conf = spark.conf
    task_bytes = _get_task_bytes(spark)
    if size_bytes <= _MIN_TASKS * task_bytes:
        return spark
    num_partitions = get_shuffle_partitions(spark)
    # Scale by powers of two to keep shuffle partitions aligned with the buckets of stored tables.
    doublings = max(
        0,
        math.ceil(math.log2(min(size_bytes / task_bytes, _MAX_TASKS) / num_partitions)),
    )
    broadcast_key = "spark.sql.autoBroadcastJoinThreshold"
    aqe_broadcast_key = "spark.sql.adaptive.autoBroadcastJoinThreshold"
    limits = {
        "spark.sql.files.maxPartitionBytes": task_bytes,
        "spark.sql.files.openCostInBytes": task_bytes // 16,
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": task_bytes * 4,
        # Planner estimates use compressed sizes, and a sorted key compresses to about one byte.
        broadcast_key: task_bytes // 4,
    }
    defaults = {
        aqe_broadcast_key: conf.get(broadcast_key),
        # Without this, shuffle files remain on disk until the driver runs garbage collection.
        "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
        "spark.sql.parquet.compression.codec": "zstd",
        # Once a dictionary is full, Parquet falls back to plain encoding and repeats the file name and hash per row.
        "parquet.dictionary.page.size": str(8 * 2**20),
    }
    overrides = {
        "spark.sql.adaptive.coalescePartitions.initialPartitionNum": str(
            num_partitions * 2**doublings
        ),
        **{
            key: str(min(limit, _parse_byte_size(conf.get(key))))
            for key, limit in limits.items()
        },
    }
    return _get_cached_session(
        spark, frozenset((defaults | conf.getAll | overrides).items())
    )


def run_concurrently(
    spark: SparkSession,
    actions: Iterable[Callable[[], Result]],
    at_once: int | None = None,
) -> list[Result]:
    """Run independent Spark actions concurrently so that straggler tasks don't leave the cluster idle.

    Results are returned in input order. All actions finish before the first error is raised. Each running action
    keeps shuffle files on disk, so use ``at_once`` to limit concurrency for large shuffles.
    """
    with ThreadPoolExecutor(at_once or _MAX_CONCURRENT_ACTIONS) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
    return [future.result() for future in futures]


def for_each(
    spark: SparkSession,
    items: Iterable[Item],
    action: Callable[[Item], Result],
    at_once: int | None = None,
) -> dict[Item, Result]:
    """Run ``action`` on all items concurrently and return the results keyed by item."""
    items = list(items)
    return dict(
        zip(
            items,
            run_concurrently(spark, [partial(action, item) for item in items], at_once),
            strict=True,
        )
    )
