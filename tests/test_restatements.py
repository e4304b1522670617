"""Test the totals as of each month close against hand-computed results for small synthetic datasets."""

from __future__ import annotations

from datetime import date

from clientmart.functions.dates import utc_date
from clientmart.queries.reports import month_close_restatements
from clientmart.sources.registry import (
    BASELINE_DEPOSITS,
    MANIFEST,
    SIGNUPS,
    TRADES,
    VENDOR_DEPOSITS,
)
from tests.support.compare import collect_sorted_tuples
from tests.support.inputs import make_bronze_rows, build_manifest, utc, write_inputs

CLOSES = [utc(2026, month, 1) for month in (3, 4, 5, 6)]
MONTH_EXPRS = (f"month({utc_date('closed_at')})", "month(business_month)")
RESULT_COLUMNS = (*MONTH_EXPRS, "row_count", "total_usd", "count_change", "change_usd")
FEBRUARY = utc(2026, 2, 9)


def test_late_signup_makes_old_trade_valid_and_earlier_row_supersedes_duplicate(
    spark, tmp_path
):
    rows = [
        *make_bronze_rows(SIGNUPS, "signups_1", [{}], FEBRUARY),
        *make_bronze_rows(
            TRADES,
            "trades_2",
            [{"trade_id": "T1", "realized_pnl_usd": "5", "status": "CLOSED"}],
            FEBRUARY,
        ),
        *make_bronze_rows(
            TRADES,
            "trades_1",
            [{"trade_id": "T1", "client_id": "late", "trade_date": "2026-01-05"}],
            FEBRUARY,
        ),
        *make_bronze_rows(
            SIGNUPS, "signups_2", [{"client_id": "late"}], loaded_at=CLOSES[1]
        ),
    ]
    assert collect_sorted_tuples(
        month_close_restatements(spark, write_inputs(tmp_path, rows), closes=CLOSES),
        *RESULT_COLUMNS,
    ) == [
        (3, 2, 1, 5, 1, 5),
        (4, 2, 1, 5, 0, 0),
        (5, 1, 1, 1, 1, 1),
        (5, 2, 0, 0, -1, -5),
        (6, 1, 1, 1, 0, 0),
    ]


def test_vendor_row_counts_from_manifest_entry_until_superseded_by_baseline(
    spark, tmp_path
):
    rows = [
        *make_bronze_rows(SIGNUPS, "signups", [{}], FEBRUARY),
        *make_bronze_rows(
            VENDOR_DEPOSITS, "a_vendor", [{"deposit_id": "D1"}], FEBRUARY
        ),
        *make_bronze_rows(
            BASELINE_DEPOSITS,
            "baseline",
            [{"deposit_id": "D1", "status": "failed"}],
            utc(2026, 4, 20),
        ),
    ]
    manifest_rows = [
        {**entry, "first_seen_at": utc(2026, 3, 15)} for entry in build_manifest(rows)
    ]
    result_df = month_close_restatements(
        spark,
        write_inputs(tmp_path, rows, tables={MANIFEST: manifest_rows}),
        closes=CLOSES,
    )
    assert collect_sorted_tuples(result_df, *RESULT_COLUMNS) == [
        (4, 2, 1, 100, 1, 100),
        (5, 2, 0, 0, -1, -100),
    ]
