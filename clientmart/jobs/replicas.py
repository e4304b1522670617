"""Export bronze as one CSV replica per source file.

Replicas contain raw personal data, so each is written once rather than on every export. A replica is rewritten only
when its source file gets a new version or is reloaded. The ``bronze_replicas`` table has one row per current replica,
stored at ``<folder>/export_name=<export_name>``. When a replica is replaced or its file is removed from bronze, its row
moves to ``superseded_replicas``, which feeds the list of folders to expire.
"""

from __future__ import annotations

import re
import uuid

from pyspark.sql import DataFrame

from clientmart.functions.sql import literal, aliased_columns
from clientmart.operators.frames import union_all
from clientmart.operators.joins import semi_join_keys
from clientmart.runtime import for_each, materialize, clone_session
from clientmart.sources.csv_exports import (
    read_csv,
    with_export_name,
    write_csv_per_source_file,
)
from clientmart.sources.files import Folder
from clientmart.sources.registry import FILE_KEY, SOURCES, Source
from clientmart.sources.warehouse import Draft, Warehouse

REPLICAS = "bronze_replicas"
SUPERSEDED_REPLICAS = "superseded_replicas"

_REPLICA_KEY = ["export_name", "bronze_table"]
_VERSION_KEY = [*FILE_KEY, "load_timestamp"]

# Characters that Spark escapes as %XX in partition folder names.
_PATH_ESCAPE_PATTERN = re.compile(r"""[\x01-\x1f"#%'*/:=?\\\x7f{\[\]^]""")


def _get_expected_replicas(source: Source, bronze_df: DataFrame) -> DataFrame:
    """Return each replica's expected metadata. The file hash identifies the content, so only audit columns are read."""
    return (
        with_export_name(bronze_df.groupBy(*_VERSION_KEY).count())
        .groupBy("export_name")
        .agg(
            *aliased_columns(
                bronze_table=literal(source.table),
                row_count="sum(count)",
                versions_hash=f"bit_xor(xxhash64({', '.join(_VERSION_KEY)}, count))",
                file_names="collect_set(source_file_name)",
            )
        )
    )


def update(draft: Draft) -> int:
    """Write missing or stale replicas, update the replica table, and return the number of rows written."""
    batch_id = uuid.uuid4().hex
    join_keys = [*_REPLICA_KEY, "row_count", "versions_hash"]
    expected_df = union_all(
        _get_expected_replicas(source, draft.read(source.table)) for source in SOURCES
    )
    existing_df = (
        draft.read(REPLICAS)
        if REPLICAS in draft
        else expected_df.selectExpr(*join_keys, "'' AS folder").limit(0)
    )
    pending_filters = {
        source: f"folder IS NULL AND bronze_table = '{source.table}'"
        for source in SOURCES
    }
    count_exprs = {
        source.table: f"coalesce(sum(IF({condition}, row_count, 0)), 0)"
        for source, condition in pending_filters.items()
    }
    plan = draft.measure(
        expected_df.join(existing_df, join_keys, "left"), **count_exprs
    )

    def write_replicas(source: Source) -> None:
        file_names = plan.rows.where(pending_filters[source]).selectExpr(
            "explode(file_names) AS source_file_name"
        )
        folder = f"{draft.root}/exports/bronze/{source.table}/{batch_id}"
        write_csv_per_source_file(draft.find(source.table, file_names), folder)

    for_each(
        draft.spark,
        [source for source in SOURCES if plan.observed[source.table]],
        write_replicas,
    )
    folder_expr = f"coalesce(folder, concat('exports/bronze/', bronze_table, '/{batch_id}')) AS folder"
    merged = draft.merge(
        REPLICAS,
        plan.rows.selectExpr(*join_keys, folder_expr),
        existing_df.select(*_REPLICA_KEY),
    )
    if merged.changed_count:
        draft.append(SUPERSEDED_REPLICAS, merged.removed)
    return sum(plan.observed[source.table] for source in SOURCES)


def list_batch_folders(warehouse: Warehouse) -> list[str]:
    """Return the batch folders that contain a current replica. Each export adds at most one per source."""
    if REPLICAS not in (snapshot := warehouse.snapshot()):
        return []
    return [
        f"{warehouse.root}/{folder}"
        for (folder,) in snapshot.read(REPLICAS).select("folder").distinct().collect()
    ]


def list_superseded_folders(warehouse: Warehouse) -> list[str]:
    """Return the paths of unexpired superseded replicas that share a batch folder with a current replica."""
    if SUPERSEDED_REPLICAS not in (snapshot := warehouse.snapshot()):
        return []
    root = Folder(warehouse.spark, warehouse.root)
    stale_df = semi_join_keys(
        snapshot.read(SUPERSEDED_REPLICAS),
        snapshot.read(REPLICAS).select("folder").distinct(),
    )
    # Materialize first: a local iterator outlives its query, and so its shuffle files.
    locations_df = materialize(stale_df.select("folder", "export_name"))
    paths = (
        f"{folder}/export_name={_PATH_ESCAPE_PATTERN.sub(lambda match: f'%{ord(match[0]):02X}', name)}"
        for folder, name in locations_df.toLocalIterator()
    )
    return [f"{root.path}/{path}" for path in paths if root.contains(path)]


def _create_small_files_session(spark: SparkSession) -> SparkSession:
    """Clone the session and tune it for reading many small files.

    By default, Spark lists folders with one task each (up to 10,000 tasks) and reads at most 32 files per task.
    """
    spark_conf = {
        "spark.sql.sources.parallelPartitionDiscovery.parallelism": 4
        * spark.sparkContext.defaultParallelism,
        "spark.sql.files.maxPartitionBytes": "64m",
        "spark.sql.files.openCostInBytes": "64k",
    }
    return clone_session(spark, spark_conf)


def read_replicas(warehouse: Warehouse, source: Source) -> DataFrame:
    """Read a source's current replicas, including the ``export_name`` column."""
    replicas_df = warehouse.read(REPLICAS)
    schema = f"{source.bronze_schema}, export_name STRING"
    spark = _create_small_files_session(replicas_df.sparkSession)

    def read_current_replicas(folder: str) -> DataFrame:
        export_names = replicas_df.where(
            f"folder = {literal(folder.removeprefix(f'{warehouse.root}/'))}"
        ).select("export_name")
        return semi_join_keys(read_csv(spark, folder, schema), export_names)

    folders = [
        folder
        for folder in list_batch_folders(warehouse)
        if folder.split("/")[-2] == source.table
    ]
    return (
        union_all(map(read_current_replicas, folders))
        if folders
        else spark.createDataFrame([], schema).limit(0)
    )
