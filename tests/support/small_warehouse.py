"""Initial delivery files for a small test warehouse. All personal data is synthetic."""

from __future__ import annotations

from pathlib import Path
from clientmart.sources.registry import (
    BASELINE_DEPOSITS,
    CHANGE_LOG,
    PROFILES,
    SIGNUPS,
    TRADES,
    VENDOR_DEPOSITS,
)
from tests.support.inputs import render_source_file

RUN_TIME_ARGS = ["--run-time", "2026-07-03T00:00:00Z"]
PII_FIELDS = {
    "email": "ada.king@mail.example",
    "full_name": "Ada King",
    "date_of_birth": "1885-12-10",
    "phone_number": "5550123",
}
DRIFTED_HEADER = [
    column for column in reversed(VENDOR_DEPOSITS.columns) if column != "payment_method"
]

FIRST_DELIVERY = {
    "client_signup.json": render_source_file(
        SIGNUPS,
        [
            PII_FIELDS,
            {"client_id": "C2", "kyc_status": "pending"},
            {"client_id": "C3", "country": "Borvia"},
        ],
    ),
    "client_profile.json": render_source_file(
        PROFILES,
        [
            {**PII_FIELDS, "risk_category": "low", "account_status": "active"},
            {**PII_FIELDS, "client_id": "late"},
        ],
    ),
    "client_deposit.json": render_source_file(
        BASELINE_DEPOSITS,
        [{"deposit_id": "B1", "payment_method": None, "credit_card": "card"}],
    ),
    "client_trade.json": render_source_file(
        TRADES,
        [
            {"trade_id": "T1", "realized_pnl_usd": "-2.5"},
            {"trade_id": "T2", "status": "open"},
            {"trade_id": "T3", "client_id": "late"},
            {"trade_id": "T3", "client_id": "C3"},
        ],
    ),
    "client_profile_cdc_1.jsonl": render_source_file(
        CHANGE_LOG,
        [
            {
                "lsn": "30",
                "effective_at": "2026-03-03T00:00:00Z",
                "account_status": "restricted",
                "account_balance_usd": "5",
            },
            {
                "lsn": "9",
                "effective_at": "2026-03-01T00:00:00Z",
                "risk_category": "high",
                "account_balance_usd": "5",
            },
            {"lsn": "10", "op": "delete", "client_id": "C2"},
            {"lsn": "11", "op": "insert", "client_id": "C4"},
        ],
    ),
    "deposits_vendor_1.csv": render_source_file(
        VENDOR_DEPOSITS,
        [
            {"deposit_id": "V1", "amount_usd": "20.25"},
            {"deposit_id": "V2", "amount_usd": "-1"},
            {"deposit_id": "V3", "client_id": "late"},
        ],
    ),
    "deposits_vendor_2.csv": render_source_file(
        VENDOR_DEPOSITS,
        [
            {"deposit_id": "V1"},
            {"deposit_id": "V4", "status": "pending", "method": "wallet"},
        ],
        DRIFTED_HEADER,
    ),
    "deposits_vendor_3.csv": "deposit_id,client_id\nV5,C1\n",
    "client_trade_cut_off.json": '[{"trade_id": "T9"',
    "notes.txt": "not a delivery",
}


def write_delivery_files(folder: Path, files: dict[str, str]) -> str:
    folder.mkdir(exist_ok=True)
    for name, content in files.items():
        (folder / name).write_text(content, newline="")
    return str(folder)
