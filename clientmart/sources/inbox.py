"""Read delivered files from a folder or from a table with one row per file.

Every file has a ``delivery_id``, ``file_name``, ``arrived_at`` and ``size``. Most are read whole into a single
``content`` value. Large files in a folder have no size limit and are read line by line (see ``line_files``).
"""

from __future__ import annotations

from dataclasses import dataclass, replace
from typing import Self

from pyspark.sql import DataFrame, SparkSession

from clientmart.functions.sql import literal
from clientmart.runtime import get_session_for_input_size, clone_session
from clientmart.sources import line_files
from clientmart.sources.files import Folder
from clientmart.sources.json_files import is_empty_array
from clientmart.sources.registry import (
    INBOX,
    INPUT_SCHEMAS,
    JSON_ARRAY,
    SOURCES,
    Source,
)

DELIVERY_METADATA_COLUMNS = ("delivery_id", "file_name", "arrived_at", "size")

# Spark's text source returns no lines for a file that contains only a byte order mark.
_MIN_LARGE_FILE_BYTES = 4
# Up to this size, reading a file in one task is faster than splitting it into records in parallel. The output is the same.
_MAX_WHOLE_FILE_BYTES = 64 * 2**20


def is_delivery_table(path: str) -> bool:
    """Return whether the inbox path is a Parquet table of deliveries rather than a folder of raw files."""
    return str(path).rstrip("/").endswith(".parquet")


def matches_sources_expr(*sources: Source) -> str:
    """Return a SQL predicate that checks whether ``file_name`` matches any of the sources."""
    return f"({' OR '.join(source.delivers('file_name') for source in sources)})"


@dataclass(frozen=True)
class Deliveries:
    """The deliveries in ``files``, filtered by a SQL ``condition`` on their metadata."""

    files: DataFrame
    condition: str = "true"

    def where(self, condition: str) -> Self:
        """Filter the deliveries. In a folder, files that don't match are never opened."""
        return replace(self, condition=f"{self.condition} AND ({condition})")

    def contents(self) -> DataFrame:
        """Return the metadata and ``content`` of the files that are read whole."""
        return self.files.selectExpr(
            "*", "bigint(octet_length(content)) AS size"
        ).where(self.condition)

    def large_digests(self) -> DataFrame | None:
        """Return the metadata, ``digest`` and ``is_empty_array`` of files not read whole, or None if there are none."""
        return None


def _file_name_expr(path: str) -> str:
    return f"url_decode(replace(substring_index({path}, '/', -1), '+', '%2B'))"


def _with_delivery_metadata(files: DataFrame) -> DataFrame:
    """Add metadata columns from Spark's file listing. Filters on them prune files without opening them."""
    return files.selectExpr(
        "xxhash64(_metadata.file_path) AS delivery_id",
        f"{_file_name_expr('_metadata.file_path')} AS file_name",
        "_metadata.file_modification_time AS arrived_at",
        "_metadata.file_size AS size",
        "_metadata.file_block_start AS split_start",
        "*",
    )


def _get_line_separator(source: Source) -> str:
    return "}" if source.file_format == JSON_ARRAY else "\n"


@dataclass(frozen=True, kw_only=True)
class FolderDeliveries(Deliveries):
    """The files under a folder, listed by Spark's ``binaryFile`` source. File paths are never collected."""

    folder: str
    longest_value: int

    @classmethod
    def of(cls, spark: SparkSession, folder: str) -> FolderDeliveries:
        """Create the deliveries by listing the folder recursively."""
        files = (
            spark.read.format("binaryFile")
            .option("recursiveFileLookup", True)
            .load(folder)
        )
        return cls(
            files,
            folder=folder,
            longest_value=int(spark.conf.get("spark.sql.sources.binaryFile.maxLength")),
        )

    @property
    def _is_large(self) -> str:
        threshold = max(
            min(_MAX_WHOLE_FILE_BYTES, self.longest_value), _MIN_LARGE_FILE_BYTES - 1
        )
        return f"(size > {threshold} AND {matches_sources_expr(*SOURCES)})"

    def _empty_files(self) -> DataFrame:
        """Return the metadata of zero-byte files. Spark lists them but produces no rows, so ``arrived_at`` is null."""
        spark = self.files.sparkSession
        input_files = spark._jvm.scala.collection.immutable.ArraySeq.unsafeWrapArray(
            self.files._jdf.inputFiles()
        )
        paths = spark._jsparkSession.createDataset(
            input_files, spark._jvm.org.apache.spark.sql.Encoders.STRING()
        )
        all_files = DataFrame(paths.toDF(), spark).selectExpr(
            r"xxhash64(regexp_replace(value, r'^(\w+):///', '$1:/')) AS delivery_id",
            f"{_file_name_expr('value')} AS file_name",
            "timestamp(NULL) AS arrived_at",
            "0L AS size",
        )
        non_empty_ids = _with_delivery_metadata(self.files).select("delivery_id")
        return all_files.where(self.condition).join(
            non_empty_ids, "delivery_id", "left_anti"
        )

    def listing(self) -> DataFrame:
        """Return the metadata of every file without opening any."""
        return (
            _with_delivery_metadata(self.files)
            .where(self.condition)
            .select(*DELIVERY_METADATA_COLUMNS)
            .union(self._empty_files())
        )

    def contents(self) -> DataFrame:
        """Return the metadata and ``content`` of the files that are read whole."""
        files = _with_delivery_metadata(self.files).where(
            f"{self.condition} AND NOT {self._is_large}"
        )
        max_bytes = self.longest_value
        # Files that match no source are only logged, so use a placeholder if the content is too large for one value.
        placeholder = f"concat_ws(' ', {literal('Too large to read:')}, size, unix_micros(arrived_at))"
        return (
            files.where(f"size <= {max_bytes}")
            .selectExpr(
                *DELIVERY_METADATA_COLUMNS, "CAST(content AS STRING) AS content"
            )
            .union(
                files.where(f"size > {max_bytes}").selectExpr(
                    *DELIVERY_METADATA_COLUMNS, placeholder
                )
            )
            .union(self._empty_files().selectExpr("*", "''"))
        )

    def _text(self, spark: SparkSession, line_sep: str) -> DataFrame:
        sources = [
            source for source in SOURCES if _get_line_separator(source) == line_sep
        ]
        text_df = _with_delivery_metadata(
            spark.read.text(self.folder, lineSep=line_sep, recursiveFileLookup=True)
        )
        filtered_df = text_df.where(
            f"{self.condition} AND {self._is_large} AND {matches_sources_expr(*sources)}"
        )
        return filtered_df.selectExpr(
            *DELIVERY_METADATA_COLUMNS,
            "split_start",
            "value AS line",
            f"char({ord(line_sep)}) AS ending",
        )

    def large_digests(self) -> DataFrame | None:
        """Return the metadata, ``digest`` and ``is_empty_array`` of the large files, or None if there are none."""
        large_files = (
            _with_delivery_metadata(self.files)
            .where(f"{self.condition} AND {self._is_large}")
            .select(*DELIVERY_METADATA_COLUMNS)
        )
        if not (max_size := large_files.selectExpr("max(size)").first()[0]):
            return None
        no_split_conf = dict.fromkeys(
            ["spark.sql.files.maxPartitionBytes", "spark.sql.files.openCostInBytes"],
            max_size,
        )
        no_split_session = clone_session(self.files.sparkSession, no_split_conf)
        lines = self._text(no_split_session, "\n").union(
            self._text(no_split_session, "}")
        )
        digests = line_files.compute_file_digests(
            lines,
            is_empty_array=f"octet_length(line) = size AND {is_empty_array('line')}",
        )
        return large_files.join(digests, "delivery_id")

    def lines(self, source: Source) -> DataFrame:
        """Read the lines of a source's large files in splits.

        Materialize the result before using it, because row IDs are assigned at read time.
        """
        text_df = self.where(matches_sources_expr(source))._text(
            self.files.sparkSession, _get_line_separator(source)
        )
        return text_df.drop("file_name", "arrived_at").selectExpr(
            "*", "monotonically_increasing_id() AS split_row"
        )


def read_deliveries(spark: SparkSession, path: str) -> Deliveries:
    """Read an inbox: a folder tree of delivered files, or a ``*.parquet`` table of deliveries.

    A table is read in a session configured for its size, since the warehouse may be much smaller or still empty.
    """
    if is_delivery_table(path):
        session = get_session_for_input_size(spark, Folder(spark, path).size())
        return Deliveries(session.read.schema(INPUT_SCHEMAS[INBOX]).parquet(str(path)))
    return FolderDeliveries.of(spark, str(path))
