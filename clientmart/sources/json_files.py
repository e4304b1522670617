"""Parse JSON arrays and JSON Lines into numbered rows of string columns.

Both readers take one row per file (name, hash, ``content``), so a single job can read any number of files. Row
numbers come from each record's position in its file, so no sort is needed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from clientmart.functions.sql import aliased_columns
from clientmart.functions.text import is_blank
from clientmart.operators.frames import repartition_by_hash
from clientmart.operators.joins import semi_join_keys
from clientmart.sources.registry import FILE_KEY, ROW_KEY, Source

_STRICT_JSON_OPTIONS = """map(
    'allowSingleQuotes', 'false', 'allowNonNumericNumbers', 'false', 'columnNameOfCorruptRecord', 'error')"""

# Skips strings, punctuation and integers up to the next number that has a fraction or an exponent.
_STRING_PATTERN = r'"(?:[^"\\]++|\\.)*+"'
_FRACTIONAL_PATTERN = r"-?(?:0|[1-9]\d*+)(?:\.\d++)?+(?:[eE][+-]?\d++)?+"
_NEXT_FRACTIONAL_PATTERN = rf'\G((?:{_STRING_PATTERN}|[^"\d-]++|-?\d++(?![.eE]))*+)({_FRACTIONAL_PATTERN})(?=\s*+[,}}\]])'


def _quote_fractional_numbers_expr(json_expr: str) -> str:
    """Quote fractional numbers so that the parser doesn't rewrite ``12345678.9`` as ``1.23456789E7``."""
    return f"""regexp_replace({json_expr}, r'{_NEXT_FRACTIONAL_PATTERN}', '$1"$2"')"""


def _parse_strict_json(
    df: DataFrame, json_column: str, source: Source, is_array: bool
) -> DataFrame:
    """Add the parsed JSON as ``value``, which is null unless the input is exactly one valid object or array of objects.

    Spark's parser ignores trailing content after the first value. To detect it, the input is wrapped in a two-element
    array that ends with a sentinel. The sentinel holds the file's own hash, which the input can't contain, and is
    parsed as the second element only if the input is one complete value.
    """
    first_column = source.columns[0]
    value_type = f"STRUCT<{source.raw_schema}>"
    sentinel = f"""'{{"{first_column}":"', source_file_sha256, '"}}'"""
    parsed_sentinel = f"parsed.items[1].{first_column}"
    has_only_objects = "true"
    if is_array:
        value_type = f"ARRAY<{value_type}>"
        sentinel = f"'[', {sentinel}, ']'"
        parsed_sentinel = f"get(parsed.items[1], 0).{first_column}"
        has_only_objects = "forall(parsed.items[0], item -> item IS NOT NULL)"
    wrapped_json = f"""concat('{{"items":[', {_quote_fractional_numbers_expr(json_column)}, ',', {sentinel}, ']}}')"""
    parsed = f"from_json({wrapped_json}, 'items ARRAY<{value_type}>, error STRING', {_STRICT_JSON_OPTIONS})"
    is_complete = f"parsed.error IS NULL AND size(parsed.items) = 2 AND {parsed_sentinel} = source_file_sha256"
    return df.selectExpr("*", f"{parsed} AS parsed").selectExpr(
        *df.columns,
        f"IF({is_complete} AND {has_only_objects}, parsed.items[0], NULL) AS value",
    )


def is_empty_array(json_expr: str) -> str:
    """Return a SQL predicate that matches ``[]``, the only valid JSON array that produces no rows."""
    return rf"{json_expr} RLIKE r'\A[ \t\r\n]*+\[[ \t\r\n]*+\][ \t\r\n]*+\z'"


def read_json_arrays(
    files: DataFrame, source: Source, spread: bool = False
) -> DataFrame:
    """Return one row per array element. A file that isn't a single valid array of objects produces no rows.

    Each file is a single value, so its rows can be repartitioned (``spread``) only after one task has parsed it.
    """
    rows = (
        _parse_strict_json(files, "content", source, is_array=True)
        .selectExpr(*FILE_KEY, "posexplode(value) AS (position, record)")
        .selectExpr(*FILE_KEY, "position + 1L AS source_row_number", "record.*")
    )
    return repartition_by_hash(rows, ROW_KEY) if spread else rows


def read_json_lines(
    files: DataFrame, source: Source, spread: bool = False
) -> DataFrame:
    """Return one row per non-blank line. Malformed lines keep their row number, with nulls and ``is_corrupt`` set."""
    non_blank_lines = rf"filter(split(content, '\n'), line -> NOT {is_blank('line')})"
    lines = files.selectExpr(
        *FILE_KEY, f"posexplode({non_blank_lines}) AS (position, line)"
    )
    return parse_json_lines(
        repartition_by_hash(lines, [*FILE_KEY, "position"]) if spread else lines, source
    )


def parse_json_lines(lines: DataFrame, source: Source) -> DataFrame:
    """Parse each ``line`` into a row. The input must include the file key and the line's ``position`` in the file."""
    numbered_df = lines.selectExpr(
        *FILE_KEY, "position + 1L AS source_row_number", "line"
    )
    parsed_df = _parse_strict_json(numbered_df, "line", source, is_array=False)
    return parsed_df.selectExpr(*ROW_KEY, "value.*", "value IS NULL AS is_corrupt")


def parse_array_records(records: DataFrame, source: Source) -> DataFrame:
    """Parse the numbered ``record`` values produced by splitting JSON arrays after each object.

    ``value`` is null unless the record is a single object preceded by the opening bracket or a comma. ``is_end``
    marks a closing bracket.
    """
    trimmed = r"regexp_replace(record, r'\A[ \t\r\n]++', '')"
    elements = records.select(
        *FILE_KEY,
        *aliased_columns(
            source_row_number="position + 1L",
            is_end=rf"{trimmed} RLIKE r'\A\][ \t\r\n]*+\z'",
            element=f"IF(startswith({trimmed}, IF(position = 0, '[', ',')), substr({trimmed}, 2), '')",
        ),
    )
    return _parse_strict_json(elements, "element", source, is_array=False).drop(
        "element"
    )


def extract_valid_array_rows(parsed_df: DataFrame) -> DataFrame:
    """Return the rows of valid files from the output of ``parse_array_records``.

    A file is valid if it contains only objects, followed by the closing bracket.
    """
    ends_with_bracket = (
        "max(IF(is_end, source_row_number, NULL)) = max(source_row_number)"
    )
    files = parsed_df.groupBy(*FILE_KEY).agg(
        *aliased_columns(
            is_valid=f"count_if(value IS NULL) = 1 AND {ends_with_bracket}"
        )
    )
    valid_files = files.where("is_valid").select(*FILE_KEY)
    return semi_join_keys(parsed_df.where("NOT is_end"), valid_files).select(
        *ROW_KEY, "value.*"
    )
