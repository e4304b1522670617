"""Tests for PII pseudonymization. All personal data is synthetic."""

from __future__ import annotations

import hashlib
import ipaddress
import random
import re
import string
from datetime import date, timedelta
from functools import cache
from itertools import combinations

import pytest
from pyspark.sql import functions as F

from clientmart.llm import queries
from clientmart.llm.pseudonyms import (
    ACCOUNT_NUMBER,
    PII_TYPES,
    FEISTEL_ROUNDS,
    feistel_permute,
    pseudonymize,
)
from tests.llm.support import (
    make_df,
    uses_python_udf,
    read_parquet_rows,
    with_conflicting_columns,
)

VALID_PII_VALUES = {
    "email": ["Ann.Lée7@example.com", "ann.lée7@EXAMPLE.com"],
    "iban": ["DE89 3704 0044 0532 0130 00", "DE89370400440532013000"],
    "card": ["4111 1111 1111 1111", "4111111111111111", "4111-1111-1111-1111"],
    "ssn": ["667-01-0001"],
    "ip_address": ["192.0.21.255"],
    "date": ["2000-02-29", "29.02.2000", "02/29/2000"],
    "phone": ["+1 (202) 555-0143", "202-555-0143", "+12025550143"],
}
PII_LOOKALIKES = (
    "4111111111111112 DE88370400440532013000 666-12-3456 1.2.3.300 01.2.3.4 1.2.3.4.5 2023-02-30 1900-02-29 "
    "x4111111111111111 version 4.0 @home"
)

ADJACENT_PII_TEXTS = [
    "BE68 5390 0754 7034",
    "BE68 5390 0754 7034 BIC",
    "BE68 5390 0754 7034 2000-02-29T10:30:00Z",
]

# Maps each value to alternative formats and to texts whose context makes it hard to detect.
FORMAT_VARIANTS = {
    "4111 1111 1111 1111": [
        "paid in 2024 4111 1111 1111 1111 thanks",
        "卡号4111111111111111。",
    ],
    "+44 20 7946 0958": ["+442079460958", "+4420-7946-0958"],
    "+49 30 901820": ["+49 30 901820 1980-12-25"],
    "1980-12-25": ["+49 30 901820 1980-12-25"],
    "1850-01-31": ["born 1850-01-31."],
    "иван.петров@example.com": ["ИВАН.ПЕТРОВ@example.com"],
    "Łukasz@example.com": ["请联系łukasz@example.com谢谢"],
}
EMAIL_LOCAL_PARTS = [
    "иван.петров",
    "o'brien",
    "Łukasz",
    "Σοφία",
    "张三丰",
    "محمد",
    "प्रिया",
    "𠀀𠀁𠀂",
    "long" * 50,
]


@pytest.fixture(scope="module")
def results(spark):
    texts = [
        value for values in VALID_PII_VALUES.values() for value in values
    ] + ADJACENT_PII_TEXTS
    texts += [
        PII_LOOKALIKES,
        None,
        "",
        "😀 call 202-555-0143, or (202) 555-0143.",
        "pad 10.0.0.1 " * 2000,
    ]
    texts += [
        text
        for value, variants in FORMAT_VARIANTS.items()
        for text in (value, *variants)
    ] + ["+44 (0)20 7946 0958"]
    texts += [
        f"{mailbox}@example.com"
        for mailbox in [*EMAIL_LOCAL_PARTS, "_", *string.digits]
    ]
    rows = pseudonymize(
        with_conflicting_columns(make_df(spark, enumerate(texts))), "test"
    ).collect()
    return {texts[row.doc_id]: row for row in rows}


def shape(text):
    return re.sub(
        r"\d",
        "9",
        "".join("A" if c.isupper() else "a" if c.islower() else c for c in text),
    )


@pytest.mark.parametrize("kind", VALID_PII_VALUES)
def test_replaces_values_and_preserves_format(results, kind):
    for value in VALID_PII_VALUES[kind]:
        row = results[value]
        assert row.text != value and shape(row.text) == shape(value)
        assert row.n_replaced == row[f"n_{kind}"] == 1


def test_pseudonyms_are_valid_and_consistent_across_formats(results):
    pseudonyms = {
        kind: [results[value].text for value in values]
        for kind, values in VALID_PII_VALUES.items()
    }
    assert len({text.lower() for text in pseudonyms["email"]}) == 1
    assert len({re.sub(r"\D", "", text)[-10:] for text in pseudonyms["phone"]}) == 1

    (card,) = {re.sub(r"\D", "", text) for text in pseudonyms["card"]}
    assert (
        sum(
            sum(divmod(int(digit) * (1 + i % 2), 10))
            for i, digit in enumerate(card[::-1])
        )
        % 10
        == 0
    )
    (iban,) = {text.replace(" ", "") for text in pseudonyms["iban"]}
    assert int("".join(str(int(char, 36)) for char in iban[4:] + iban[:4])) % 97 == 1

    parsed_date = date.fromisoformat(pseudonyms["date"][0])
    assert pseudonyms["date"][1:] == [
        parsed_date.strftime("%d.%m.%Y"),
        parsed_date.strftime("%m/%d/%Y"),
    ]
    assert ipaddress.ip_address(pseudonyms["ip_address"][0])


def test_preserves_non_pii_text(results):
    for text in (PII_LOOKALIKES, None, ""):
        assert (results[text].text, results[text].n_replaced) == (text, 0)
    phone = results["202-555-0143"].text
    assert (
        results["😀 call 202-555-0143, or (202) 555-0143."].text
        == f"😀 call {phone}, or ({phone[:3]}) {phone[4:]}."
    )
    long_row = results["pad 10.0.0.1 " * 2000]
    assert long_row.n_ip_address == 2000 and len(set(long_row.text.split())) == 2


def test_detects_pii_with_trailing_text(results):
    iban, with_word, with_timestamp = (
        results[text].text for text in ADJACENT_PII_TEXTS
    )
    assert iban != ADJACENT_PII_TEXTS[0]
    assert (with_word, with_timestamp) == (
        f"{iban} BIC",
        f"{iban} {results['2000-02-29'].text}T10:30:00Z",
    )


@pytest.mark.parametrize("value", FORMAT_VARIANTS)
def test_pseudonym_is_stable_across_formats_and_contexts(results, value):
    def get_normalized_output(text):
        return re.sub(r"\W", "", results[text].text.lower())

    assert results[value].text != value
    assert all(
        get_normalized_output(value) in get_normalized_output(variant)
        for variant in FORMAT_VARIANTS[value]
    )


def test_trunk_prefix_is_preserved_and_does_not_affect_pseudonym(results):
    assert results["+44 (0)20 7946 0958"].text == results[
        "+44 20 7946 0958"
    ].text.replace("+44 ", "+44 (0)")


@pytest.mark.parametrize("mailbox", EMAIL_LOCAL_PARTS)
def test_replaces_email_local_parts_of_any_script_and_length(results, mailbox):
    row = results[f"{mailbox}@example.com"]
    pseudonym = row.text.removesuffix("@example.com")
    assert row.n_email == 1 and list(map(str.isupper, pseudonym)) == list(
        map(str.isupper, mailbox)
    )
    assert [ord(char) // 128 for char in pseudonym.lower()] == [
        ord(char) // 128 for char in mailbox.lower()
    ]
    assert (
        pseudonym[:2] != mailbox[:2]
        and sum(a == b for a, b in zip(pseudonym, mailbox, strict=True))
        < len(mailbox) / 2
    )


def test_counts_only_changed_values(results):
    for address in (f"{mailbox}@example.com" for mailbox in ["_", *string.digits]):
        assert results[address].n_replaced == (results[address].text != address)


def test_permutes_dates_within_century_consistently_across_formats(spark):
    days = [date(1900, 1, 1) + timedelta(offset) for offset in range(36_524)]
    date_formats = ["%m/%d/%Y", "%d/%m/%Y"]
    sample_days = days[::41]
    texts = [" ".join(map(str, days[i::8])) for i in range(8)]
    texts += [
        " ".join(day.strftime(fmt) for day in sample_days) for fmt in date_formats
    ]
    pseudonyms = {}
    for row in pseudonymize(
        make_df(spark, enumerate(texts)).repartition(8), "test"
    ).collect():
        pseudonyms |= zip(texts[row.doc_id].split(), row.text.split(), strict=True)
    assert {pseudonyms[str(day)] for day in days} == set(map(str, days))
    for fmt in date_formats:
        assert all(
            pseudonyms[day.strftime(fmt)]
            == date.fromisoformat(pseudonyms[str(day)]).strftime(fmt)
            for day in sample_days
        )


def reference_feistel(digits, radices, kind, tweak=""):
    def digest(*parts):
        return hashlib.sha256(":".join(map(str, parts)).encode()).hexdigest()

    digits = list(digits)
    for round_number in range(1, FEISTEL_ROUNDS + 1):
        seed = digest(
            digest(kind, "test") + tweak,
            round_number,
            radices,
            digits[1 - round_number % 2 :: 2],
        )
        for i in range(round_number % 2, len(digits), 2):
            digits[i] = (digits[i] + int(digest(seed, i)[:15], 16)) % radices[i]
    return digits


def reference_encrypt_characters(text, kind, tweak=""):
    chars = re.findall("[a-z0-9]", text)
    alphabets = [
        string.digits if char.isdigit() else string.ascii_lowercase for char in chars
    ]
    indices = reference_feistel(
        map(str.index, alphabets, chars), list(map(len, alphabets)), kind, tweak
    )
    encrypted_chars = (
        alphabet[index] for alphabet, index in zip(alphabets, indices, strict=True)
    )
    return re.sub("[a-z0-9]", lambda _: next(encrypted_chars), text)


def with_check_digit(payload):
    digits = re.sub(r"\D", "", payload)[::-1]
    return payload + str(
        -sum(
            sum(divmod(int(digit) * (2 - i % 2), 10)) for i, digit in enumerate(digits)
        )
        % 10
    )


def reference_pseudonym(value):
    """Return (PII type, pseudonym) or None. Covers only the formats that occur in the random test texts."""
    if re.fullmatch(r"[a-z']+@example\.com", value):
        return (
            "email",
            reference_encrypt_characters(
                value.partition("@")[0], "email", "example.com"
            )
            + "@example.com",
        )
    if (
        re.fullmatch(r"[2-6]\d{3}([ -]\d{4}){3}", value)
        and with_check_digit(value[:-1]) == value
    ):
        return "card", with_check_digit(
            value[0] + reference_encrypt_characters(value[1:-1], "card")
        )
    if re.fullmatch(r"\d(\.\d){3}", value):
        return "ip_address", reference_encrypt_characters(value, "ip_address")
    if re.fullmatch(r"19\d\d-(\d\d)-\1", value):
        year, month = int(value[2:4]), int(value[5:7])
        leap_cycle, month_index = reference_feistel(
            [year // 4, year % 4 * 12 + month - 1], [25, 48], "date", "19"
        )
        return "date", str(
            date(
                1900 + leap_cycle * 4 + month_index // 12,
                month_index % 12 + 1,
                month_index % 12 + 1,
            )
        )
    if re.fullmatch(r"\+49([ .-]?\d){6,13}", value):
        return "phone", "+49" + reference_encrypt_characters(value[3:], "phone")
    return None


def reference_pseudonymized_texts(text):
    """Return every output produced by replacing a maximum-weight set of non-overlapping PII spans."""
    priority = {kind.name: len(PII_TYPES) - rank for rank, kind in enumerate(PII_TYPES)}
    valid_spans = [
        (start, end, *match)
        for start, end in combinations(range(len(text) + 1), 2)
        if not text[:start][-1:].isalnum() and not text[end:][:1].isalnum()
        if (match := reference_pseudonym(text[start:end]))
    ]

    @cache
    def solve_suffix(offset):
        candidates = {(0, text[offset:])}
        for start, end, kind, pseudonym in valid_spans:
            weight = 1000 * len(pseudonym.replace(" ", "")) + priority[kind]
            if start >= offset:
                candidates |= {
                    (weight + suffix_weight, text[offset:start] + pseudonym + suffix)
                    for suffix_weight, suffix in solve_suffix(end)
                }
        return {
            candidate for candidate in candidates if candidate[0] == max(candidates)[0]
        }

    return {result for _, result in solve_suffix(0)}


def test_adjacent_values_match_reference_implementation(spark):
    rng = random.Random(2)

    def generate_digit_group():
        return str(rng.randint(2000, 6999))

    def generate_value():
        month = rng.randint(1, 12)
        return rng.choice(
            [
                generate_digit_group(),
                with_check_digit(
                    " ".join(generate_digit_group() for _ in range(4))[:-1]
                ),
                f"+49 30 {generate_digit_group()}",
                f"19{rng.randint(10, 99)}-{month:02d}-{month:02d}",
                ".".join(rng.choices(string.digits, k=4)),
                f"o'{''.join(rng.choices('abc', k=4))}@example.com",
                "é😀",
            ]
        )

    texts = [" ".join(generate_value() for _ in range(6)) for _ in range(200)]
    for row in pseudonymize(make_df(spark, enumerate(texts)), "test").collect():
        assert row.text in reference_pseudonymized_texts(texts[row.doc_id])


def test_permutes_account_numbers_separately_from_cards(spark):
    def luhn_checksum(number):
        return (
            sum(
                sum(divmod(int(digit) * (1 + i % 2), 10))
                for i, digit in enumerate(number[::-1])
            )
            % 10
        )

    numbers = [
        f"{prefix}1111111111111{suffix:02d}" for prefix in "049" for suffix in range(30)
    ]
    rows = pseudonymize(
        make_df(spark, enumerate(numbers)), "test", (*PII_TYPES, ACCOUNT_NUMBER)
    ).collect()
    assert len({row.text for row in rows} - set(numbers)) == len(numbers)
    for row in rows:
        original = numbers[row.doc_id]
        is_card = original[0] == "4" and luhn_checksum(original) == 0
        assert (shape(row.text), row.text[0], luhn_checksum(row.text)) == (
            shape(original),
            original[0],
            luhn_checksum(original),
        )
        assert (row.n_replaced, row.n_card, row.n_account_number) == (
            1,
            is_card,
            not is_card,
        )


def test_feistel_network_is_key_dependent_permutation(spark):
    digits = F.array(
        F.col("id") % 3, F.floor(F.col("id") / 3) % 10, F.floor(F.col("id") / 30)
    )
    permuted = (
        spark.range(210)
        .select(
            *(feistel_permute(digits, F.lit([3, 10, 7]), F.lit(key)) for key in "ab")
        )
        .collect()
    )
    domain = {(a, b, c) for a in range(3) for b in range(10) for c in range(7)}
    assert (
        {tuple(row[0]) for row in permuted}
        == {tuple(row[1]) for row in permuted}
        == domain
    )
    assert sum(row[0] == row[1] for row in permuted) < 10


def test_handles_edge_case_inputs_and_rejects_empty_key(spark):
    docs_df = make_df(spark, [(None, "10.0.0.1"), (1, "10.0.0.1"), (1, "10.0.0.1")])
    result_df = pseudonymize(docs_df, "test")
    assert result_df.count() == 3 and result_df.select("text").distinct().count() == 1
    assert pseudonymize(docs_df.limit(0), "test").count() == 0
    with pytest.raises(ValueError):
        pseudonymize(docs_df, "")


def test_query_replaces_pii_without_python_udfs(spark, generated_dir):
    result_df = queries.pseudonymized_documents(spark, str(generated_dir))
    assert not uses_python_udf(result_df)
    texts = dict(result_df.select("doc_id", "text").collect())
    for doc in read_parquet_rows(generated_dir, "documents"):
        pii_values = re.findall(
            r"[\w.]+@[\w.]+|\(\d{3}\) \d{3}-\d{4}|\d+\.\d+\.\d+\.\d+|\b\d{16}\b",
            doc["text"],
        )
        assert not any(value in texts[doc["doc_id"]] for value in pii_values)
        assert re.search(r"[\d@]", doc["text"]) or texts[doc["doc_id"]] == doc["text"]
