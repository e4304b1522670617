"""PII masking, tokenization and age banding. All functions expect cleaned strings."""

from __future__ import annotations

from clientmart.functions.sql import case_when, literal

# Exclusive upper bound of each age band. Ages beyond the last band fall into OLDEST_AGE_BAND.
AGE_BANDS = {
    "under_18": 18,
    "18_24": 25,
    "25_34": 35,
    "35_44": 45,
    "45_54": 55,
    "55_64": 65,
}
OLDEST_AGE_BAND = "65_plus"
EARLIEST_PLAUSIBLE_BIRTH_YEAR = 1900


def tokenize_pii(text: str, salt: str = "") -> str:
    """Return a case-insensitive SHA-256 token for the value. Null is hashed as an empty string."""
    return f"sha2(concat({literal(salt)}, lower(coalesce({text}, ''))), 256)"


def mask_email(email: str) -> str:
    """Mask an email address: ``ada@host`` becomes ``a***@host``. Values without an ``@`` become null."""
    at_position = f"instr({email}, '@')"
    return f"IF({at_position} > 0, concat(left({email}, least({at_position} - 1, 1)), '***', substring({email}, {at_position})), NULL)"


def mask_name(name: str) -> str:
    """Collapse whitespace and mask all but each word's initial: ``Ada  King`` becomes ``A** K***``."""
    normalized = rf"regexp_replace({name}, r'\p{{IsWhite_Space}}+', ' ')"
    return f"regexp_replace({normalized}, '(?<=[^ ])[^ ]', '*')"


def mask_all_but_last_four(text: str) -> str:
    """Mask all but the last four characters: ``5550123`` becomes ``***0123``."""
    return f"concat(repeat('*', length({text}) - 4), right({text}, 4))"


def birth_year(date_of_birth: str) -> str:
    """Extract the year from the first four characters, or return null if they aren't all digits."""
    return rf"IF({date_of_birth} RLIKE r'\A\d{{4}}', CAST(left({date_of_birth}, 4) AS INT), NULL)"


def age_band(date_of_birth: str, current_year: int) -> str:
    """Return the band for the age reached in ``current_year``, or null if the birth year is missing."""
    age = f"{current_year} - {birth_year(date_of_birth)}"
    branches = {
        f"{age} < {upper_bound}": literal(band)
        for band, upper_bound in AGE_BANDS.items()
    }
    return case_when({f"{age} IS NULL": "NULL", **branches}, literal(OLDEST_AGE_BAND))


def is_implausible_birth_date(date_of_birth: str) -> str:
    """Check whether the birth year is before ``EARLIEST_PLAUSIBLE_BIRTH_YEAR``."""
    return f"coalesce({birth_year(date_of_birth)} < {EARLIEST_PLAUSIBLE_BIRTH_YEAR}, false)"


def is_card_number(text: str) -> str:
    """Check whether the string consists of 13 to 19 digits, ignoring spaces and hyphens."""
    return rf"{text} RLIKE r'\A[ -]*+(?:\d[ -]*+){{13,19}}+\z'"


def contains_email(text: str) -> str:
    """Check whether the string contains an ``@`` with a non-space character on both sides."""
    return f"(contains({text}, '@') AND {text} RLIKE '[^ ]@[^ ]')"
