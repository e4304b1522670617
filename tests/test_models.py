"""Tests for results with no SQL equivalent: error bounds, models on held-out clients, scoring and matching."""

from __future__ import annotations

import random
import zlib
from collections import defaultdict
from datetime import date, timedelta

import numpy as np
import pytest
from clientmart.operators.sequences import MAX_WINDOW_ROWS_SETTING
from clientmart.plans import anomalies, models, reversals
from clientmart.queries.index import QUERIES
from clientmart.sources.registry import BASELINE_DEPOSITS, SIGNUPS, VENDOR_DEPOSITS
from tests.support.compare import collect_sorted_tuples
from tests.support.inputs import make_df, make_bronze_rows, write_inputs

DEPOSITS_SCHEMA = (
    "deposit_id STRING, client_id STRING, deposit_date DATE, amount_usd DOUBLE, fee_usd DOUBLE, "
    "processing_days INT, payment_method STRING, deposit_status STRING, source_system STRING"
)
SCORED_FROM = date(2026, 3, 1)


def make_deposit(deposit_id, client_id, amount, fee=0.0, days=1, day=0):
    return (
        deposit_id,
        client_id,
        date(2026, 1, 1) + timedelta(day),
        amount,
        fee,
        days,
        "wire",
        "completed",
        "vendor_deposit",
    )


@pytest.mark.parametrize(
    ("trained", "estimate"),
    [([], "medium"), (["high"], "high"), (["low", "LOW"], "low")],
)
def test_risk_estimates_ignore_held_out_labels_and_handle_small_training_sets(
    spark, trained, estimate
):
    clients = [
        ("held0", "medium"),
        ("held5", "medium"),
        *((f"{i}x", risk) for i, risk in enumerate(trained)),
    ]
    trades_df = make_df(
        spark,
        "client_id STRING, volume_lots DOUBLE, realized_pnl_usd DOUBLE, trade_status STRING",
        [(client, float(i), -1e300, "closed") for i, (client, _) in enumerate(clients)],
    )
    result_df = models.estimate_risk_categories(
        make_df(spark, "client_id STRING, risk_category STRING", clients), trades_df
    )
    assert collect_sorted_tuples(result_df, "client_id", "estimated_risk") == [
        ("held0", estimate),
        ("held5", estimate),
    ]


@pytest.mark.parametrize(
    "sizes", [[], [7, 7, 7], [1, 1, 2, 9], [1] * 300 + [2, 3, 4, 5]]
)
def test_segment_count_is_limited_by_distinct_feature_vectors(spark, sizes):
    activity_df = make_df(
        spark,
        "client_id STRING, size INT",
        [(f"C{i}", size) for i, size in enumerate(sizes)],
    )
    activity_df = activity_df.selectExpr(
        "*",
        "1 AS is_funded_client",
        *(f"size AS {name}" for name in models.SEGMENT_MEASURES),
    )
    actual = set(
        collect_sorted_tuples(
            models.segments(activity_df).join(activity_df, "client_id"),
            "segment",
            "size",
            "round(distance, 9)",
        )
    )
    assert actual == {
        (segment, size, 0) for segment, size in enumerate(sorted(set(sizes)))
    }


def test_injected_anomalies_are_flagged_with_correct_main_deviation(spark):
    rng = random.Random(6)
    log_means = {f"C{i}": 5 + rng.gauss(0, 0.7) for i in range(60)} | {"modest": 3.8}
    amounts = [
        (client, float(np.exp(log_mean + rng.gauss(0, 0.2))))
        for client, log_mean in log_means.items()
        for _ in range(30)
    ]
    normal_deposits = [
        make_deposit(f"D{i}", client, amount, amount * 0.02, rng.randrange(4))
        for i, (client, amount) in enumerate(amounts)
    ]
    normal_deposits.append(make_deposit("fee not stated", "quiet", 150.0, fee=0.0))
    outliers = [
        make_deposit("amount_for_method", "new", 500_000.0, 10_000.0),
        make_deposit("amount_for_client", "modest", 1_000.0, 20.0),
        make_deposit("fee_for_method", "other", 150.0, 30.0),
        make_deposit("days_for_method", "another", 150.0, 3.0, days=400),
    ]
    scores_df = anomalies.score_deposits(
        make_df(spark, DEPOSITS_SCHEMA, normal_deposits + outliers)
    )
    assert scores_df.where("anomaly_score >= 0").count() == len(
        normal_deposits + outliers
    )
    assert collect_sorted_tuples(
        scores_df.where("needs_review"), "deposit_id", "main_deviation"
    ) == sorted((row[0], row[0]) for row in outliers)


@pytest.mark.parametrize("max_window_rows", [20, 10**6])
def test_reversal_cancels_latest_open_deposit_with_same_amount(
    spark, configure, max_window_rows
):
    configure({MAX_WINDOW_ROWS_SETTING: max_window_rows})
    rng = random.Random(7)
    rows = [
        make_deposit(
            f"D{i}",
            rng.choice("aaab"),
            rng.choice([10.0, 10.0, -10.0, -10.0, 5.0, -5.0]),
            day=rng.randrange(60),
        )
        for i in range(400)
    ]
    open_deposits, pairs = defaultdict(list), {}
    for deposit_id, client, _, amount, *_ in sorted(
        rows, key=lambda row: (row[2], row[3] < 0, zlib.crc32(row[0].encode()))
    ):
        if amount > 0:
            open_deposits[client, amount].append(deposit_id)
        elif open_deposits[client, -amount]:
            reversed_id = open_deposits[client, -amount].pop()
            pairs |= {deposit_id: reversed_id, reversed_id: deposit_id}
    entries_df = make_df(spark, DEPOSITS_SCHEMA, rows)
    result_df = reversals.net_deposits(
        entries_df.where("amount_usd > 0"), entries_df.where("amount_usd < 0")
    )
    expected = [
        (row[0], pairs.get(row[0]), row[3] if row[3] > 0 or row[0] in pairs else 0)
        for row in rows
    ]
    assert collect_sorted_tuples(
        result_df, "deposit_id", "paired_deposit_id", "net_amount_usd"
    ) == sorted(expected)


def test_only_otherwise_valid_negatives_become_reversals(spark, tmp_path):
    negative_deposits = [
        {"deposit_id": "too early", "deposit_date": "2026-01-31"},
        {"deposit_id": "reversal"},
        {"deposit_id": "reversal"},
        {"deposit_id": "one too many", "deposit_date": "2026-02-09"},
        {"deposit_id": "stranger", "client_id": "C9"},
        {"deposit_id": "pending", "status": "pending"},
        {"deposit_id": "typo"},
        {"deposit_id": "typo", "amount_usd": "7"},
    ]
    bronze_rows = [
        *make_bronze_rows(SIGNUPS, "signups", [{}]),
        *make_bronze_rows(BASELINE_DEPOSITS, "baseline", [{"deposit_id": "original"}]),
        *make_bronze_rows(
            VENDOR_DEPOSITS,
            "vendor",
            [{"amount_usd": "-100.00", **row} for row in negative_deposits],
        ),
    ]
    result_df = QUERIES["reversal_reclassification"](
        spark, write_inputs(tmp_path, bronze_rows)
    )
    assert collect_sorted_tuples(
        result_df, "deposit_id", "entry_type", "net_amount_usd"
    ) == [
        ("one too many", "unproven_negative", 0),
        ("original", "reversed_deposit", 100),
        ("reversal", "reversal", -100),
        ("too early", "unproven_negative", 0),
        ("typo", "deposit", 7),
    ]


def test_flags_rare_method_outliers_and_per_client_fee_and_processing_time_outliers(
    spark,
):
    client_terms = {f"C{i}": (0.005 * 1.1**i, 1 + i) for i in range(30)}
    normal_deposits = [
        make_deposit(f"{client}-{i}", client, 100.0 + i, (100 + i) * fee_rate, days)
        for client, (fee_rate, days) in client_terms.items()
        for i in range(60)
    ]
    rare_method_deposit = list(make_deposit("one-off", "C15", 1e9, 5e8, 900))
    rare_method_deposit[6] = "seen only here"
    outliers = [
        make_deposit("fee_for_client", "C3", 100.0, 7.0, 4),
        make_deposit("days_for_client", "C4", 100.0, 0.73, 40),
    ]
    scores_df = anomalies.score_deposits(
        make_df(
            spark,
            DEPOSITS_SCHEMA,
            [*normal_deposits, *outliers, tuple(rare_method_deposit)],
        )
    )
    actual = dict(
        collect_sorted_tuples(
            scores_df.where("needs_review"), "deposit_id", "main_deviation"
        )
    )
    assert actual.pop("one-off")
    assert actual == {row[0]: row[0] for row in outliers}
