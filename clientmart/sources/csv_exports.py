"""Lossless CSV exports for external consumers. Nulls are written as empty fields and empty strings as ``""``."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from clientmart.sources.files import without_globbing

_CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
    "timeZone": "UTC",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ssX",
}

# With committer v2, each task commits its own output. Otherwise the driver serially renames one folder per source file.
_TASK_COMMIT_OPTIONS = {"mapreduce.fileoutputcommitter.algorithm.version": "2"}

# The compressed output is mostly incompressible hashes, so higher compression levels don't help.
_FAST_GZIP_OPTIONS = {"zlib.compress.level": "BEST_SPEED"}


def write_csv(
    df: DataFrame,
    path: str,
    partition_columns: Sequence[str] = (),
    compression: str = "none",
) -> None:
    """Write a DataFrame to a new folder of CSV part files, each with a header."""
    df.write.options(**_CSV_OPTIONS, **_FAST_GZIP_OPTIONS).partitionBy(
        *partition_columns
    ).csv(path, compression=compression)


def with_export_name(bronze_df: DataFrame) -> DataFrame:
    """Add each row's replica name as ``export_name``: the source file name with its extension replaced by ``.csv``."""
    stem_expr = r"regexp_replace(source_file_name, r'(?<=.)\.[^.]*\z', '')"
    return bronze_df.selectExpr("*", f"concat({stem_expr}, '.csv') AS export_name")


def write_csv_per_source_file(bronze_df: DataFrame, path: str) -> None:
    """Write one CSV per source file under ``export_name=<stem>.csv``, with all file versions sorted by row number.

    A failed write may leave partial output, so publish ``path`` only after the write succeeds.
    """
    (
        with_export_name(bronze_df)
        .repartitionByRange("export_name")
        .sortWithinPartitions(
            "export_name", "source_row_number", "load_timestamp", "source_file_sha256"
        )
        .write.options(**_CSV_OPTIONS, **_TASK_COMMIT_OPTIONS, maxRecordsPerFile=0)
        .partitionBy("export_name")
        .csv(path)
    )


def read_csv(
    spark: SparkSession, folders: str | Sequence[str], schema: StructType | str
) -> DataFrame:
    """Read a CSV export from one or more folders."""
    paths = [
        without_globbing(folder)
        for folder in ([folders] if isinstance(folders, str) else folders)
    ]
    # Shrink the input buffer: the parser allocates one per file, with a default size of a million characters.
    reader = spark.read.options(**_CSV_OPTIONS, inputBufferSize=2**15)
    # Empty fields are read as null regardless of nullValue. The sentinel stops quoted empty strings from becoming null.
    return reader.csv(
        paths, schema, multiLine=True, mode="FAILFAST", nullValue="\0null\0"
    )
