"""Anomaly scoring for deposits that pass rule-based checks but are outliers for their payment method or client."""

from __future__ import annotations

from pyspark.sql import DataFrame

from clientmart.functions.sql import aliased_columns
from clientmart.operators.joins import lookup_join

REVIEW_THRESHOLD = 4.0

# Interquartile range (IQR) of a normal distribution, in standard deviations.
_IQR_PER_STDDEV = 1.349
# Prior weight, in deposits, for shrinking a payment method's quartiles towards the global quartiles.
_PRIOR_METHOD_DEPOSITS = 20
# Prior weight, in deposits, for shrinking a client's statistics towards mean 0 and variance 1.
_PRIOR_DEPOSITS = 2
# Variance floor, so a client who always deposits the same amount isn't flagged for a small difference.
_MIN_CLIENT_VARIANCE = 0.1


def _signed_log(value: str) -> str:
    return f"sign({value}) * log1p(abs({value}))"


# Silver stores missing fees as zero, so treat a zero fee as unknown.
_FEE_PERCENT = "IF(fee_usd = 0, NULL, least(greatest(fee_usd / greatest(abs(amount_usd), 1), -1e9), 1e9) * 100)"

# Measure -> (log-scaled expression, minimum spread). The floor is needed as methods often charge a fixed percentage.
_MEASURES = {
    "amount": (_signed_log("amount_usd"), 0.25),
    "fee": (_signed_log(_FEE_PERCENT), 0.1),
    "days": (_signed_log("double(processing_days)"), 0.4),
}


def _with_method_deviations(deposits: DataFrame) -> DataFrame:
    """Add ``<measure>_for_method``, a robust z-score based on the payment method's median and IQR.

    Both statistics are robust to outliers. They are shrunk towards the global values, more strongly for rare methods,
    so a deposit never defines its own baseline. Quartiles are exact over rounded values, which limits memory use.
    """
    with_measures = deposits.select(
        "*", *aliased_columns(**{name: expr for name, (expr, _) in _MEASURES.items()})
    )
    quartiles = {
        f"usual_{name}": f"percentile(rint({name} * 50) / 50, array(0.25, 0.5, 0.75))"
        for name in _MEASURES
    }
    weights = {
        f"weight_{name}": f"greatest(count({name}) - 1, 0) / (count({name}) - 1 + {_PRIOR_METHOD_DEPOSITS})"
        for name in _MEASURES
    }
    global_quartiles = with_measures.agg(*aliased_columns(**quartiles)).first()
    z_scores = {}
    for name, (_, min_stddev) in _MEASURES.items():
        q1, median, q3 = (
            f"(weight_{name} * usual_{name}[{index}] + (1 - weight_{name}) * {value}D)"
            for index, value in enumerate(
                global_quartiles[f"usual_{name}"] or (0, 0, 0)
            )
        )
        stddev = f"greatest(({q3} - {q1}) / {_IQR_PER_STDDEV}, {min_stddev})"
        z_scores[f"{name}_for_method"] = f"round(({name} - {median}) / {stddev}, 3)"
    method_stats = with_measures.groupBy("payment_method").agg(
        *aliased_columns(**quartiles, **weights)
    )
    return lookup_join(with_measures, method_stats, ["payment_method"]).select(
        *deposits.columns, *aliased_columns(**z_scores)
    )


def _with_client_deviations(deposits: DataFrame) -> DataFrame:
    """Add ``<measure>_for_client``, a leave-one-out z-score against the client's deposits across all methods."""
    agg_exprs, z_scores = {}, {}
    for name in _MEASURES:
        score = f"{name}_for_method"
        agg_exprs |= {
            f"n_{name}": f"count({score})",
            f"sum_{name}": f"sum({score})",
            f"squares_{name}": f"sum(pow({score}, 2))",
        }
        effective_n = f"(n_{name} - 1 + {_PRIOR_DEPOSITS})"
        mean = f"(sum_{name} - {score}) / {effective_n}"
        variance = f"(squares_{name} - pow({score}, 2) + {_PRIOR_DEPOSITS}) / {effective_n} - pow({mean}, 2)"
        stddev = f"sqrt(greatest({variance}, {_MIN_CLIENT_VARIANCE}))"
        z_scores[f"{name}_for_client"] = f"round(({score} - {mean}) / {stddev}, 3)"
    client_stats = deposits.groupBy("client_id").agg(*aliased_columns(**agg_exprs))
    return lookup_join(deposits, client_stats, ["client_id"]).select(
        *deposits.columns, *aliased_columns(**z_scores)
    )


def score_deposits(
    deposits: DataFrame, threshold: float = REVIEW_THRESHOLD
) -> DataFrame:
    """Score each deposit by its largest absolute z-score, and record which one it is in ``main_deviation``.

    Amount, fee rate and processing time are compared with the payment method's baseline and with the client's other
    deposits. ``needs_review`` flags scores of at least ``threshold``.
    """
    deposit_cols = [
        "deposit_id",
        "client_id",
        "deposit_date",
        "amount_usd",
        "fee_usd",
        "processing_days",
    ]
    z_score_cols = [
        f"{name}_for_{group}" for group in ("method", "client") for name in _MEASURES
    ]
    score_structs = ", ".join(
        f"struct(abs({name}) AS anomaly_score, '{name}' AS main_deviation)"
        for name in z_score_cols
    )
    return (
        deposits.selectExpr(*deposit_cols, "lower(payment_method) AS payment_method")
        .transform(_with_method_deviations)
        .transform(_with_client_deviations)
        .fillna(0, z_score_cols)
        .selectExpr("*", f"inline(array(greatest({score_structs})))")
        .selectExpr("*", f"anomaly_score >= {threshold} AS needs_review")
    )
