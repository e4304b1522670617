"""Parse CSV files with schema drift into numbered rows of string columns.

Spark's CSV source applies one header to all files in a read and silently misaligns values when a file orders or
names its columns differently. This module maps each file by its own header, handling any number of layouts in one job.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from clientmart.operators.frames import repartition_by_hash
from clientmart.sources.registry import FILE_KEY, ROW_KEY, Source

# A field may start with a quoted section, in which commas, line breaks and doubled quotes are treated as data.
_FIELD_PATTERN = r'(?:"(?:[^"]++|"")*+")?+(?:[^,\r\n]++|\r(?!\n))*+'
_RECORD_PATTERN = rf"({_FIELD_PATTERN}(?:,{_FIELD_PATTERN})*+)(?:\r?\n|\z)"


def _split_fields_expr(record: str) -> str:
    unquote_expr = """IF(field LIKE '"%"', replace(substring(field, 2, length(field) - 2), '""', '"'), field)"""
    quoted_split_expr = f"transform(regexp_extract_all(concat({record}, ','), r'({_FIELD_PATTERN}),'), field -> {unquote_expr})"
    return f"""IF(contains({record}, '"'), {quoted_split_expr}, split({record}, ','))"""


def header_names_expr(content: str) -> str:
    """Build a SQL expression that parses a file's first record into an array of column names."""
    return _split_fields_expr(
        rf"regexp_extract({content}, r'\A(?:\r?\n)*+{_RECORD_PATTERN}')"
    )


def column_positions_expr(header: str, source: Source) -> str:
    """Build a SQL array of each source column's index in ``header``, using the last exact match for each name."""
    reverse_positions = (
        f"nullif(array_position(reverse({header}), '{name}'), 0)"
        for name in source.columns
    )
    index_exprs = (
        f"int(size({header}) - {position})" for position in reverse_positions
    )
    return f"array({', '.join(index_exprs)})"


def read_csv_files(files: DataFrame, source: Source, spread: bool = False) -> DataFrame:
    """Return one row per record after the header. Missing columns and empty fields are null; values are not trimmed."""
    non_empty_records_expr = (
        f"array_remove(regexp_extract_all(content, r'{_RECORD_PATTERN}'), '')"
    )
    records_df = (
        files.selectExpr(
            *FILE_KEY, "content", f"{header_names_expr('content')} AS header"
        )
        .selectExpr(
            *FILE_KEY, "content", f"{column_positions_expr('header', source)} AS places"
        )
        .selectExpr(
            *FILE_KEY,
            "places",
            f"posexplode({non_empty_records_expr}) AS (position, record)",
        )
    )
    return parse_csv_records(
        (
            repartition_by_hash(records_df, [*FILE_KEY, "position"])
            if spread
            else records_df
        ),
        source,
    )


def parse_csv_records(records_df: DataFrame, source: Source) -> DataFrame:
    """Parse each non-header ``record``, given its file key, ``position`` in the file and column indexes (``places``)."""
    column_exprs = [
        f"nullif(get(fields, places[{index}]), '') AS {column}"
        for index, column in enumerate(source.columns)
    ]
    return (
        records_df.where("position > 0")
        .selectExpr(
            "*",
            "bigint(position) AS source_row_number",
            f"{_split_fields_expr('record')} AS fields",
        )
        .selectExpr(*ROW_KEY, *column_exprs)
    )
