"""Small synthetic warehouse input with dense key collisions and many deliberately malformed values.

IDs are drawn from small pools and timestamps from a few days, so that duplicates, ties, late-arriving rows and
rule conflicts, which are rare in realistic data, all occur together.
"""

from __future__ import annotations

import hashlib
import random
from datetime import date, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from clientmart.sources import registry
from clientmart.sources.registry import (
    DELIVERY_CALENDAR,
    MANIFEST,
    SOURCES,
    WIDE_CHANGE_LOG,
    Source,
)
from tests.support.compare import Record
from tests.support.inputs import (
    render_source_file,
    make_bronze_rows,
    build_manifest,
    utc,
    write_inputs,
)

_DAYS = [
    "2025-06-30",
    "2025-12-31",
    "2026-02-28",
    "2026-03-01",
    "2026-03-08",
    "2026-03-31",
    "2026-06-30",
    "2026-07-01",
]
_TIMES = [
    f"{day}T{time}Z" for day in _DAYS for time in ("00:00:00", "05:45:00", "23:59:59")
]
_NUMBERS = [
    "10",
    "10.00",
    "-10",
    "0",
    ".75",
    "5.",
    "+1.5e2",
    "19.99",
    "-250.5",
    "12345678.9",
]
_CARD = "0000 1111-2222 3333"

# Maps each column to (typical values, malformed values).
_VALUES = {
    "client_id": (
        ["C1"] * 12 + [f"C{number}" for number in range(2, 26)] + ["c1", "Ć1", "😀"],
        [],
    ),
    "deposit_id": ([f"D{number}" for number in range(70)], []),
    "trade_id": ([f"T{number}" for number in range(70)], []),
    "lsn": (
        [str(number * 7 - 21) for number in range(90)] + ["007", "+14", str(2**63 - 1)],
        ["1.0", str(2**63)],
    ),
    "op": (["update"] * 4 + ["delete"] * 3 + ["insert", "DELETE"], []),
    "status": (["completed", "Completed", "closed", "CLOSED", "pending"], []),
    "country": (["Arland", "Arland", "arland", "Östmark", "all", "unknown"], []),
    "email": (
        [f"user{number}@mail.example" for number in range(20)]
        + ["USER1@mail.example", "@x", "a@b@c", "x"],
        [],
    ),
    "full_name": (["Ada  King", "É　李 😀😀", "X", 'O\'Neil "Jo" a\\b/c'], []),
    "date_of_birth": (
        ["1899-12-31", "1900", "2008-01-01", "2009-01-01", "1961-05-05"],
        ["12/03/1990", "198"],
    ),
    "phone_number": (
        [f"+999 555-01{number:02d}" for number in range(15)]
        + ["99955501 01", "123", "555012"],
        [],
    ),
    "kyc_status": (["approved", "APPROVED", "pending", "rejected", "expired"], []),
    "risk_category": (["low", "LOW", "medium", "high", None, None], []),
    "account_status": (["active", "restricted", "Restricted", None, None], []),
    "payment_method": (["wire", "Wire", None, 'a,"b"\r\nc', "#1"], []),
    "credit_card": ([None, None, "voucher", _CARD], []),
    "promo_code": ([None, "A", "me@mail.example", _CARD, "a\rb", "\\"], []),
    "processing_days": (["0", "02", "-1", "3"], ["1.0", "99999999999"]),
    **dict.fromkeys(
        ["signup_date", "deposit_date", "trade_date"],
        (_DAYS, ["2026-02-30", "2026-3-1", "0000-01-01"]),
    ),
    **dict.fromkeys(
        ["effective_at", "last_login_at"],
        (_TIMES, ["2026-03-01T24:00:00Z", "2026-03-01 10:00:00"]),
    ),
    **dict.fromkeys(
        [
            "amount_usd",
            "fee_usd",
            "volume_lots",
            "realized_pnl_usd",
            "account_balance_usd",
        ],
        (_NUMBERS, ["NaN", "7.5d", "1e999", "1,250.00", "٣"]),
    ),
}
_EXTENSIONS = {
    registry.JSON_ARRAY: "json",
    registry.JSON_LINES: "jsonl",
    registry.CSV: "csv",
}


def _value(rng: random.Random, column: str) -> str | None:
    typical, malformed = _VALUES.get(column, (["a", "B", "b"], []))
    if rng.random() < 0.07:
        return rng.choice([None, "", " \t", *malformed])
    value = rng.choice(typical)
    return f"\xa0{value}　\n" if value and rng.random() < 0.1 else value


def _rows(rng: random.Random, source: Source) -> list[Record]:
    count = 8 if source is registry.SIGNUPS else 30
    return [
        {column: _value(rng, column) for column in source.columns} for _ in range(count)
    ]


def _make_wide_change_log(rng: random.Random) -> pa.Table:
    values = {
        "kyc": ["a", "", " a"],
        "limit": [1.5, 2.0],
        "consent": [True, False],
        "pref": ["x", "y"],
    }
    events = [
        {
            "lsn": lsn,
            "op": rng.choice(["update", "delete"]),
            "client_id": rng.choice(["C1", "C1", "C2", "C3"]),
            "effective_at": utc(2026, 3, rng.randint(1, 5)),
            **{
                f"{group}_0{n}": rng.choice([None, None, *pool])
                for group, pool in values.items()
                for n in (2, 1)
            },
        }
        for lsn in rng.sample(range(1000), 40)
    ]
    return pa.Table.from_pylist(events + events[:10])


def write_messy_inputs(folder: Path, seed: int = 0) -> Path:
    """Write all input tables, covering redelivered, modified, partially loaded, lost, blocked and unreadable files."""
    rng = random.Random(seed)
    loaded_rows = []
    partial_rows = []
    lost_rows = []
    inbox = [("notes.txt", "x"), ("client_trade_cut.json", '[{"a": 1}')]
    for source in SOURCES:
        names = [
            f"{source.file_prefix}{number} ü%=.{_EXTENSIONS[source.file_format]}"
            for number in range(8)
        ]
        for name in (names[1], names[2], names[2], names[3], names[4]):
            loaded_rows += make_bronze_rows(
                source,
                name,
                _rows(rng, source),
                utc(2026, 6, rng.choice([12, 19, 26, 27, 30])),
            )
        inbox += [
            (name, render_source_file(source, _rows(rng, source)))
            for name in (names[0], names[2], *names[5:])
        ]
        for target_rows, (name, content) in zip(
            (partial_rows, lost_rows, loaded_rows), inbox[-3:], strict=True
        ):
            digest = hashlib.sha256(content.encode()).hexdigest()
            rows = make_bronze_rows(
                source,
                name,
                _rows(rng, source) + _rows(rng, source)[:3],
                utc(2026, 6, 27),
            )
            target_rows += [{**row, "source_file_sha256": digest} for row in rows]
        inbox.append(inbox[-5])
    vendor = registry.VENDOR_DEPOSITS
    inbox.append(
        (
            "deposits_vendor_blocked.csv",
            render_source_file(vendor, _rows(rng, vendor), vendor.columns[:4]),
        )
    )
    for source in (vendor, registry.TRADES):
        orphan_rows = [{**row, "client_id": "awaited"} for row in _rows(rng, source)]
        loaded_rows += make_bronze_rows(
            source, f"{source.file_prefix}2", orphan_rows, utc(2026, 6, 26)
        )
    for source, ids in ((registry.BASELINE_DEPOSITS, "AB"), (vendor, "XYZ")):
        loaded_rows += make_bronze_rows(
            source,
            f"{source.file_prefix}twice",
            [{"deposit_id": letter} for letter in ids],
        )

    manifest = build_manifest(loaded_rows + lost_rows)
    vendor_entries = [
        entry for entry in manifest if entry["source_system"] == vendor.system
    ]
    vendor_entries[1]["header_columns"] = None
    vendor_entries[3]["header_columns"] = vendor_entries[3]["header_columns"].replace(
        "payment_method,", ""
    )
    calendar = [
        {
            "source_file_name": name,
            "expected_delivery_date": date(2026, 6, 18),
            "due_at": utc(2026, 6, 19) + timedelta(days),
        }
        for name, days in {
            **{entry["source_file_name"]: 0 for entry in vendor_entries},
            "never.csv": 1,
            "undue.csv": 14,
        }.items()
    ]
    write_inputs(
        folder,
        loaded_rows + partial_rows,
        inbox,
        {MANIFEST: manifest, DELIVERY_CALENDAR: calendar},
    )
    pq.write_table(_make_wide_change_log(rng), folder / f"{WIDE_CHANGE_LOG}.parquet")
    return folder
