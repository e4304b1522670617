"""Canonical JSON serialization and row hashing.

The canonical form has sorted keys, no whitespace, explicit nulls, ASCII-only strings and no scientific notation.
It matches Python's ``json.dumps(row, sort_keys=True, separators=(",", ":"))`` for doubles from 1e-4 to 1e16, so
a consumer can verify a hash without Spark.
"""

from __future__ import annotations

from pyspark.sql.types import StructType

from clientmart.functions.sql import literal, literals

_JSON_OPTIONS = {
    "writeNonAsciiCharacterAsCodePoint": "true",
    "timeZone": "UTC",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ssX",
}


def _serialize_with_to_json(value: str) -> str:
    options = literals(part for option in _JSON_OPTIONS.items() for part in option)
    return f"btrim(to_json(array({value}), map({options})), '[]')"


def _serialize_quoted(value: str) -> str:
    return f"""concat('"', string({value}), '"')"""


def _serialize_string(text: str) -> str:
    """Serialize a string as JSON. Most strings only need quoting.

    The rest need post-processing because Spark writes Unicode escapes in uppercase and doesn't escape DEL.
    """
    tokens = rf"regexp_extract_all(replace({_serialize_with_to_json(text)}, chr(127), r'\u007f'), r'\\u....|\\.|[^\\]+', 0)"
    escaped = rf"array_join(transform({tokens}, piece -> IF(startswith(piece, r'\u'), lower(piece), piece)), '')"
    return rf"IF({text} NOT RLIKE r'\A[ !#-\[\]-~]*+\z', {escaped}, {_serialize_quoted(text)})"


def _serialize_double(number: str) -> str:
    """Serialize a double in its shortest form. Spark's cast uses scientific notation outside 1e-3 to 1e7."""
    magnitude = f"abs({number})"
    uses_exponent = f"({magnitude} >= 1e7 AND {magnitude} < 1e16) OR ({magnitude} >= 1e-4 AND {magnitude} < 1e-3)"
    zero_padded = f"string(CAST({number} AS DECIMAL(38, 21)))"
    return rf"IF({uses_exponent}, regexp_replace({zero_padded}, r'(?<=\d)0+\z', ''), string({number}))"


def _serialize_integer(number: str) -> str:
    return f"string({number})"


_SERIALIZERS = {
    "string": _serialize_string,
    "double": _serialize_double,
    "date": _serialize_quoted,
    "integer": _serialize_integer,
    "long": _serialize_integer,
}


def canonical_json(schema: StructType) -> str:
    """Serialize the columns of ``schema`` as a canonical JSON object."""
    parts = []
    for name in sorted(schema.names):
        serialize = _SERIALIZERS.get(
            schema[name].dataType.typeName(), _serialize_with_to_json
        )
        prefix = "," if parts else "{"
        parts += [literal(f'{prefix}"{name}":'), f"coalesce({serialize(name)}, 'null')"]
    return f"concat({', '.join(parts)}, '}}')"


def row_hash(schema: StructType) -> str:
    """Return the SHA-256 hash of the columns of ``schema``, serialized as canonical JSON."""
    return f"sha2({canonical_json(schema)}, 256)"
