"""Replacing personal data with pseudonyms of the same format, in built-in functions only.

A value is found by its shape and validated. It is then read as a row of numbers, each with its own range, and a keyed
Feistel network permutes that row within those ranges (Black and Rogaway, "Ciphers with Arbitrary Finite Domains",
CT-RSA 2002). So a pseudonym is a valid value of its kind, different values never share one, and equal values get the
same one in every document, however they are punctuated. No table of values is built and nothing is shuffled.

Shapes may overlap, as those of a year and the card after it do. So all candidates are validated first, and then those
are chosen that together cover the most of the text.
"""

from __future__ import annotations

import hashlib
import string
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from datetime import date, timedelta
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clientmart.llm.expressions import make_struct, find_all, let, replace_all, total
from clientmart.llm.overlaps import (
    select_max_weight_spans,
    find_overlapping_matches,
    replace_spans,
)

FEISTEL_ROUNDS = 10

_UNICODE_PAGE_SIZE = 128
_CYCLES_PER_CENTURY = 25
# One more character covered outweighs the preference for a kind.
_CHARACTER_WEIGHT = 1000

# Per layout of a date: its pattern, and the replacements that turn it into year-month-day and back.
_ISO_DATE_PATTERN = r"(\d{4})-(\d\d)-(\d\d)"
_DATE_FORMATS = (
    (_ISO_DATE_PATTERN, "$1-$2-$3", "$1-$2-$3"),
    (r"(\d\d)\.(\d\d)\.(\d{4})", "$3-$2-$1", "$3.$2.$1"),
    (r"(1[3-9]|[23]\d)/(\d\d)/(\d{4})", "$3-$2-$1", "$3/$2/$1"),
    (r"(\d\d)/(\d\d)/(\d{4})", "$3-$1-$2", "$2/$3/$1"),
)

# A social security number has an area from 1 to 899 other than 666, a group from 1 to 99 and a serial from 1 to 9999.
_SSN_RANGES = [898, 99, 9999]
_UNUSED_SSN_AREA = 666

# The calling codes of one or two digits, by ITU-T E.164. All others have three.
_SHORT_CALLING_CODES = "1|2[07]|3[0-469]|4[013-9]|5[1-8]|6[0-6]|7|8[1246]|9[0-58]"

# The countries whose IBANs have each length, by ISO 13616. The length tells an IBAN's end from the word after it.
_IBAN_COUNTRIES_BY_LENGTH = {
    15: "NO",
    16: "BE",
    18: "DK FI FK FO GL NL SD",
    19: "MK SI",
    20: "AT BA EE KZ LT LU MN XK",
    21: "CH HR LI LV",
    22: "BG BH CR DE GB GE IE ME RS VA",
    23: "AE GI IL IQ OM SO TL",
    24: "AD CZ ES MD PK RO SA SE SK TN VG",
    25: "LY PT ST",
    26: "IS TR",
    27: "BI DJ FR GR IT MC MR SM",
    28: "AL AZ BY CY DO GT HN HU LB NI PL SV",
    29: "BR EG PS QA UA",
    30: "JO KW MU YE",
    31: "MT SC",
    32: "LC",
    33: "RU",
}
_IBAN_PATTERNS = (
    *(
        rf"(?:{codes.replace(' ', '|')})\d\d(?: ?[A-Z\d]){{{length - 4}}}"
        for length, codes in _IBAN_COUNTRIES_BY_LENGTH.items()
    ),
    r"[A-Z]{2}\d\d(?: ?[A-Z\d]{4}){2,7}(?: ?[A-Z\d]{1,3})?",
)

# Thai, Lao, Chinese and Japanese put no space between a word and a value.
_UNSPACED_SCRIPT_RANGES = r"\x{0E00}-\x{0EFF}\x{2E80}-\x{9FFF}"

# A value doesn't touch other letters or digits, except that a time may follow a date.
_WORD_CHAR_PATTERN = rf"[\p{{L}}\d&&[^{_UNSPACED_SCRIPT_RANGES}]]"
_VALUE_START = rf"(?<!{_WORD_CHAR_PATTERN})"
_VALUE_END = rf"(?:(?!{_WORD_CHAR_PATTERN})|(?=T\d\d)(?<=-\d\d-\d\d))"


def _char_run_pattern(punctuation: str) -> str:
    """A run of letters, digits and the punctuation, or of unspaced letters. It can't begin inside another."""
    classes = (
        rf"[\p{{L}}\p{{M}}\p{{Nd}}{punctuation}&&[^{_UNSPACED_SCRIPT_RANGES}]]",
        rf"[\p{{L}}\p{{M}}&&[{_UNSPACED_SCRIPT_RANGES}]]",
    )
    return f"(?:{'|'.join(f'(?<!{each}){each}++' for each in classes)})"


_MAILBOX = _char_run_pattern(r"._%+'’\-")
_DOMAIN_LABEL = _char_run_pattern(r"\-")


def feistel_permute(numbers: Column, ranges: Column, key: Column) -> Column:
    """Permute an array of integers, each from 0 to below its range, under a key.

    Rounds take turns at the even and the odd places, and add to each a keyed hash of the places that rest.
    """

    def permute(sizes: Column) -> Column:
        def one_round(state: Column, number: Column) -> Column:
            def add_noise(seed: Column) -> Column:
                def moved(value: Column, place: Column) -> Column:
                    noise = F.conv(
                        F.substring(F.sha2(F.concat_ws(":", seed, place), 256), 1, 15),
                        16,
                        10,
                    ).cast("long")
                    shifted = ((value + noise) % sizes[place]).cast("int")
                    return F.when((place + number) % 2 == 0, shifted).otherwise(value)

                return F.transform(state, moved)

            resting = F.filter(state, lambda _, place: (place + number) % 2 == 1)
            source = F.concat_ws(
                ":", key, number, sizes.cast("string"), resting.cast("string")
            )
            return let(F.sha2(source, 256), add_noise)

        return F.aggregate(
            F.sequence(F.lit(1), F.lit(FEISTEL_ROUNDS)),
            numbers.cast("array<int>"),
            one_round,
        )

    return let(ranges, permute)


def _is_uppercase(character: Column) -> Column:
    return (F.lower(character) != character) & (
        F.upper(F.lower(character)) == character
    )


def _character_class(character: Column) -> Column:
    has_capital = (F.upper(character) != character) & (
        F.lower(F.upper(character)) == character
    )
    return (
        F.when(character.rlike(r"\p{Nd}"), "digit")
        .when(character.rlike(r"\p{M}"), "mark")
        .when(
            character.rlike(r"\p{L}") & ~_is_uppercase(character),
            F.when(has_capital, "small").otherwise("caseless"),
        )
    )


def _ascii_alphabet(small: Column) -> Column:
    return F.when(small.between("0", "9"), string.digits).when(
        small.between("a", "z"), string.ascii_lowercase
    )


def _unicode_alphabet(small: Column) -> Column:
    """The characters of the same class on the same page of Unicode, which as a rule are of the same script."""
    first = F.ascii(small) - F.ascii(small) % _UNICODE_PAGE_SIZE
    codes = F.sequence(first, first + _UNICODE_PAGE_SIZE - 1)
    page = F.transform(
        codes, lambda code: F.decode(F.unhex(F.lpad(F.hex(code), 8, "0")), "UTF-32")
    )
    alike = let(
        _character_class(small),
        lambda own: F.filter(page, lambda other: _character_class(other) == own),
    )
    return F.coalesce(_ascii_alphabet(small), F.array_join(alike, ""))


def _permute_characters(
    text: Column, key: Column, alphabet_of: Callable[[Column], Column] = _ascii_alphabet
) -> Column:
    """Permute the letters and digits of a text together, each within its alphabet. Case and separators stay."""
    pattern = r"[\p{L}\p{M}\p{Nd}]"

    def locate(character: Column) -> Column:
        def within_alphabet(small: Column) -> Column:
            def described(own: Column) -> Column:
                at = F.position(small, own) - 1
                return make_struct(
                    alphabet=own,
                    size=F.length(own),
                    at=at,
                    is_capital=small != character,
                )

            return let(alphabet_of(small), described)

        return let(
            F.when(_is_uppercase(character), F.lower(character)).otherwise(character),
            within_alphabet,
        )

    def spelled(old: Column, at: Column) -> Column:
        small = F.substring(old.alphabet, at + 1, 1)
        return F.when(old.is_capital, F.upper(small)).otherwise(small)

    def permuted(located: Column) -> Column:
        return F.zip_with(
            located, feistel_permute(located.at, located.size, key), spelled
        )

    return replace_all(
        text, pattern, let(F.transform(find_all(text, pattern), locate), permuted)
    )


def _pseudonymize_email(value: Column, key: Column) -> Column:
    """The mailbox changes and the domain stays."""
    domain = F.substring_index(value, "@", -1)
    mailbox = _permute_characters(
        F.substring_index(value, "@", 1),
        F.concat(key, F.lower(domain)),
        _unicode_alphabet,
    )
    return F.concat(mailbox, F.lit("@"), domain)


def _luhn_check_digit(body: Column) -> Column:
    digits = F.reverse(find_all(body, r"\d")).cast("array<int>")
    doubled = F.transform(digits, lambda digit, place: digit * (2 - place % 2))
    return F.pmod(
        -total(F.transform(doubled, lambda n: F.when(n > 9, n - 9).otherwise(n))).cast(
            "int"
        ),
        10,
    )


def _pseudonymize_card(value: Column, key: Column) -> Column:
    """The first digit, which names the network, stays, and the check digit is made anew."""

    def completed(body: Column) -> Column:
        return let(
            body, lambda known: F.concat(known, _luhn_check_digit(known).cast("string"))
        )

    network = F.substring(value, 1, 1)
    account = F.substring(value, 2, F.length(value) - 2)
    is_valid = completed(F.concat(network, account)) == value
    return F.when(
        is_valid, completed(F.concat(network, _permute_characters(account, key)))
    )


def _pseudonymize_account_number(value: Column, key: Column) -> Column:
    """As for a card, but the last digit misses the check digit by as much as before. So it never becomes a card."""
    first = F.substring(value, 1, 1)
    middle = F.substring(value, 2, F.length(value) - 2)
    last = F.right(value, F.lit(1))
    miss = last.cast("int") - _luhn_check_digit(F.concat(first, middle))

    def completed(body: Column) -> Column:
        return F.concat(body, F.pmod(_luhn_check_digit(body) + miss, 10).cast("string"))

    return let(F.concat(first, _permute_characters(middle, key)), completed)


def _pseudonymize_iban(value: Column, key: Column) -> Column:
    """The country stays, and the check digits are made anew."""
    country = F.substring(value, 1, 2)
    account = F.substr(value, F.lit(5))

    def append(remainder: Column, character: Column) -> Column:
        return (
            F.concat(remainder.cast("string"), F.conv(character, 36, 10)).cast("int")
            % 97
        )

    def completed(number: Column) -> Column:
        remainder = F.aggregate(
            find_all(F.concat(number, country, F.lit("00")), r"\w"), F.lit(0), append
        )
        return F.format_string("%s%02d%s", country, 98 - remainder, number)

    return F.when(
        completed(account) == value, let(_permute_characters(account, key), completed)
    )


def _pseudonymize_ssn(value: Column, key: Column) -> Column:
    area, group, serial = (F.split(value, "-")[place].cast("int") for place in range(3))
    is_valid = (
        area.between(1, 899) & (area != _UNUSED_SSN_AREA) & (group > 0) & (serial > 0)
    )
    numbers = F.array(
        area - 1 - (area > _UNUSED_SSN_AREA).cast("int"), group - 1, serial - 1
    )

    def written(new: Column) -> Column:
        new_area = new[0] + 1 + (new[0] + 1 >= _UNUSED_SSN_AREA).cast("int")
        return F.format_string("%03d-%02d-%04d", new_area, new[1] + 1, new[2] + 1)

    return F.when(
        is_valid, let(feistel_permute(numbers, F.lit(_SSN_RANGES), key), written)
    )


def _pseudonymize_ip_address(value: Column, key: Column) -> Column:
    """Each of the four numbers keeps its count of digits."""
    parts = F.split(value, r"\.")
    lowest = F.transform(
        parts, lambda part: F.element_at(F.lit([0, 10, 100]), F.length(part))
    )
    ranges = F.transform(
        parts, lambda part: F.element_at(F.lit([10, 90, 156]), F.length(part))
    )
    numbers = F.zip_with(parts, lowest, lambda part, low: part.cast("int") - low)
    is_valid = F.array_min(
        F.zip_with(numbers, ranges, lambda number, size: number.between(0, size - 1))
    )
    permuted = F.zip_with(
        feistel_permute(numbers, ranges, key),
        lowest,
        lambda number, low: (number + low).cast("string"),
    )
    return F.when(is_valid, F.array_join(permuted, "."))


def _day_permutation_classes() -> list[str]:
    """The days of a four-year cycle, each as ``year-month-day;``, in the classes within which they are permuted.

    A day above 12 stays so, and thus readable in either order. Where day and month could be swapped, the two readings
    have the same place in two classes, so that the pseudonym is right whichever was meant.
    """
    cycle = [date(2000, 1, 1) + timedelta(days) for days in range(4 * 365 + 1)]
    rising = [day for day in cycle if day.month < day.day <= 12]
    swapped = [day.replace(month=day.day, day=day.month) for day in rising]
    classes = (
        [day for day in cycle if day.day > 12],
        rising,
        swapped,
        [day for day in cycle if day.month == day.day],
    )
    return ["".join(f"{day.year % 4}-{day:%m-%d};" for day in days) for days in classes]


def _permute_date(iso: Column, key: Column) -> Column:
    """Permute a date within its century, as the number of its four-year cycle and its place in its class."""
    century = F.substring(iso, 1, 2)
    year = F.substring(iso, 3, 2).cast("int")
    width = len("0-01-31;")
    own = F.concat((year % 4).cast("string"), F.substring(iso, 5, 6))

    def within(days: Column) -> Column:
        def written(numbers: Column) -> Column:
            day = F.substring(days, numbers[1] * width + 1, width - 1)
            new_year = numbers[0] * 4 + F.substring(day, 1, 1).cast("int")
            return F.format_string(
                "%s%02d%s", century, new_year, F.substring(day, 2, 6)
            )

        def step(numbers: Column, attempt: Column) -> Column:
            # Most centuries lack their first 29 February. The one date that would land there goes on.
            is_due = (attempt == 1) | written(numbers).try_cast("date").isNull()
            ranges = F.array(F.lit(_CYCLES_PER_CENTURY), F.length(days) / width).cast(
                "array<int>"
            )
            return F.when(
                is_due, feistel_permute(numbers, ranges, F.concat(key, century))
            ).otherwise(numbers)

        numbers = F.array(year / 4, F.position(own, days) / width).cast("array<int>")
        return F.aggregate(F.lit([1, 2]), numbers, step, written)

    return let(
        F.filter(F.lit(_day_permutation_classes()), lambda days: days.contains(own))[0],
        within,
    )


def _pseudonymize_date(value: Column, key: Column) -> Column:
    def as_before(iso: Column) -> Column:
        return F.coalesce(
            *(
                F.when(
                    value.rlike(layout), F.regexp_replace(iso, _ISO_DATE_PATTERN, back)
                )
                for layout, _, back in _DATE_FORMATS
            )
        )

    def permuted(iso: Column) -> Column:
        return F.when(
            iso.try_cast("date").isNotNull(), let(_permute_date(iso, key), as_before)
        )

    readings = (
        F.when(value.rlike(layout), F.regexp_replace(value, layout, iso))
        for layout, iso, _ in _DATE_FORMATS
    )
    return let(F.coalesce(*readings), permuted)


def _pseudonymize_phone(value: Column, key: Column) -> Column:
    """The country code stays, and so does a trunk prefix in brackets after it."""
    country = F.regexp_extract(
        value, rf"^\+(?:{_SHORT_CALLING_CODES}|(?:\D*\d){{3}})(?:[ .-]?\(0\))?", 0
    )
    national = _permute_characters(F.substr(value, F.length(country) + 1), key)
    return F.when(
        F.regexp_count(value, F.lit(r"\d")).between(8, 15), F.concat(country, national)
    )


def _first_words(text: Column, count: Column) -> Column:
    return F.call_function("substring_index", text, F.lit(" "), count)


@dataclass(frozen=True)
class PiiType:
    """A kind of personal value. ``pseudonym(value, key)`` is null for a match of ``pattern`` that isn't valid."""

    name: str
    pattern: str
    pseudonym: Callable[[Column, Column], Column]

    def candidates(self, text: Column, secret: str, preference: int) -> Column:
        """The valid values of this kind as spans. A match may run on into its neighbour, so its heads count too."""
        key = F.lit(hashlib.sha256(f"{self.name}:{secret}".encode()).hexdigest())

        def judged(start: Column, value: Column) -> Column:
            return make_struct(
                start=start,
                end=start + F.octet_length(value),
                weight=F.length(F.replace(value, F.lit(" "))).cast("long")
                * _CHARACTER_WEIGHT
                + preference,
                kind=F.lit(self.name),
                old=value,
                new=F.when(
                    value.rlike(f"^(?:{self.pattern})$"), self.pseudonym(value, key)
                ),
            )

        def heads(found: Column) -> Column:
            values = F.transform(
                F.split(found.match, " "),
                lambda _, last: _first_words(found.match, last + 1),
            )
            return F.transform(values, partial(judged, found.start))

        matches = find_overlapping_matches(text, self.pattern, _VALUE_START, _VALUE_END)
        return F.filter(
            F.flatten(F.transform(matches, heads)), lambda span: span.new.isNotNull()
        )


# Of two valid values that overlap and are equally long, that of the earlier kind counts.
PII_TYPES = (
    PiiType(
        "email",
        rf"{_MAILBOX}@{_DOMAIN_LABEL}(?:\.{_DOMAIN_LABEL})++",
        _pseudonymize_email,
    ),
    PiiType(
        "iban", rf"(?=[A-Z]{{2}}\d\d)(?:{'|'.join(_IBAN_PATTERNS)})", _pseudonymize_iban
    ),
    PiiType(
        "card",
        r"[2-6]\d{3}(?:\d{9,15}|(?:[ -]\d{4}){3}|[ -]\d{6}[ -]\d{5})",
        _pseudonymize_card,
    ),
    PiiType("ssn", r"\d{3}-\d\d-\d{4}", _pseudonymize_ssn),
    PiiType(
        "ip_address",
        r"(?<!\d\.)\d{1,3}(?:\.\d{1,3}){3}(?!\.\d)",
        _pseudonymize_ip_address,
    ),
    PiiType(
        "date", "|".join(layout for layout, _, _ in _DATE_FORMATS), _pseudonymize_date
    ),
    PiiType(
        "phone",
        r"(?:\+1[ .-]?)?(?:\(\d{3}\) ?|\d{3}[ .-])\d{3}[ .-]\d{4}|\+[1-9](?:[ .-]?\(?\d\)?){6,13}[ .-]?\d",
        _pseudonymize_phone,
    ),
)

# Sixteen digits that are no valid card. A mistyped card or a customer number names a person too, but can't be told
# from a harmless serial number. Callers who would rather change both append this to ``KINDS``.
ACCOUNT_NUMBER = PiiType(
    "account_number", r"\d{16}|\d{4}(?:-\d{4}){3}", _pseudonymize_account_number
)


def pseudonymize(
    docs: DataFrame, secret: str, kinds: Sequence[PiiType] = PII_TYPES
) -> DataFrame:
    """Replace valid personal values with pseudonyms that depend only on the value and on ``secret``.

    One row per input row: ``doc_id``, the new ``text``, which has the old one's length, ``n_replaced`` and
    ``n_<kind>`` for each kind. Look-alikes that fail validation (a wrong check digit, 30 February, an address with
    300 in it) stay as they are. A value that happens to be its own pseudonym is not counted. A date with slashes may
    have its day or its month first.

    A null text stays null and an empty one empty, with counts of 0, and a long one is searched to its end. Ids and
    further columns play no part, so repeated rows get equal results. An empty table gives an empty table.

    A key derived from the secret is part of the query plan, so plans and event logs need the secret's protection.
    """
    if not secret:
        raise ValueError("pseudonyms without a secret could be reversed by anyone")
    text = F.col("text")
    candidates = F.concat(
        *(
            kind.candidates(text, secret, len(kinds) - rank)
            for rank, kind in enumerate(kinds)
        )
    )
    changed = F.filter(
        select_max_weight_spans(candidates), lambda span: span.new != span.old
    )

    def count(kind: PiiType) -> Column:
        return F.size(F.filter("found", lambda span: span.kind == kind.name)).cast(
            "long"
        )

    readable = docs.select("doc_id", F.make_valid_utf8("text").alias("text"))
    return readable.withColumn(
        "found", F.when(text.rlike(r"[\d@]"), changed).otherwise(F.array())
    ).select(
        "doc_id",
        F.when(F.size("found") > 0, replace_spans(text, F.col("found")))
        .otherwise(text)
        .alias("text"),
        F.size("found").cast("long").alias("n_replaced"),
        *(count(kind).alias(f"n_{kind.name}") for kind in kinds),
    )
