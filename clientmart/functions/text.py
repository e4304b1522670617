"""String cleaning expressions for raw input."""

from __future__ import annotations

from clientmart.functions.sql import literal

# The code points with the Unicode White_Space property.
WHITE_SPACE = (
    "\t\n\v\f\r \x85\xa0\u1680\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)


def clean(text: str) -> str:
    """Trim Unicode whitespace from both ends and convert empty strings to null.

    Nearly all values start and end with a visible ASCII character. Checking those two bytes first costs about
    half as much as trimming against 25 characters.
    """
    last_byte = f"substring(CAST({text} AS BINARY), -1)"
    is_trimmed = f"{text} >= '!' AND {text} < '~' AND {last_byte} > X'20' AND {last_byte} < X'7F'"
    return (
        f"IF({is_trimmed}, {text}, nullif(btrim({text}, {literal(WHITE_SPACE)}), ''))"
    )


def is_blank(text: str) -> str:
    """Check whether the string is null, empty or only Unicode whitespace."""
    return rf"({text} IS NULL OR {text} NOT RLIKE r'\P{{IsWhite_Space}}')"


def coalesce_unknown(*expressions: str) -> str:
    """Return the first non-null value, defaulting to ``unknown``."""
    return f"coalesce({', '.join(expressions)}, 'unknown')"


def digits_only(text: str) -> str:
    """Remove all characters except ASCII digits."""
    return f"regexp_replace({text}, '[^0-9]+', '')"
