"""Client models: funding propensity, risk category and segmentation. All are applied as plain column expressions."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clientmart.functions.sql import literal, literals, aliased_columns
from clientmart.functions.text import coalesce_unknown
from clientmart.operators.joins import lookup_join
from clientmart.plans.gold import IS_CLOSED, IS_COMPLETED
from clientmart.runtime import materialize

SIGNUP_ATTRIBUTES = (
    "country",
    "referral_source",
    "account_type",
    "kyc_status",
    "signup_platform",
    "promo_code",
)
RISK_CATEGORIES = ("low", "medium", "high")
SEGMENT_MEASURES = (
    "total_deposit_count",
    "total_deposit_amount_usd",
    "total_trade_count",
    "total_realized_pnl_usd",
)

_FUNDING_DAYS = 30
# Smoothing pseudo-count per attribute value, which shrinks rare values towards the base funding rate.
_PRIOR_CLIENTS = 10


def _funding_outcomes(signups: DataFrame, deposits: DataFrame) -> DataFrame:
    """Label each signup with ``funded_in_30_days``. Deposits are reduced to distinct dates to bound per-client data."""
    deposit_days = (
        deposits.where(IS_COMPLETED)
        .groupBy("client_id")
        .agg(*aliased_columns(days="collect_set(deposit_date)"))
    )
    is_funded = f"exists(days, day -> datediff(day, signup_date) >= 0 AND datediff(day, signup_date) <= {_FUNDING_DAYS})"
    return signups.join(deposit_days, "client_id", "left").selectExpr(
        *signups.columns, f"int({is_funded} IS TRUE) AS funded_in_30_days"
    )


def score_funding_propensity(
    signups: DataFrame, deposits: DataFrame, scored_from: date
) -> DataFrame:
    """Predict the probability of funding within 30 days for clients who signed up on or after ``scored_from``.

    The model is a weight-of-evidence scorecard, fitted on earlier signups in a single aggregation. Each signup
    attribute value adds its weight to the base log-odds. Values not seen in training have zero weight.
    """
    clients = materialize(_funding_outcomes(signups, deposits))
    is_training = f"signup_date < {literal(scored_from)}"
    (base_rate,) = (
        clients.where(is_training)
        .selectExpr("(count_if(funded_in_30_days = 1) + 1) / (count(*) + 2)")
        .first()
    )
    base_log_odds = f"ln({base_rate!r}D / (1 - {base_rate!r}D))"

    stack_args = ", ".join(
        f"'{name}', {coalesce_unknown(f'lower({name})')}" for name in SIGNUP_ATTRIBUTES
    )
    unpivoted = clients.selectExpr(
        "*", f"stack({len(SIGNUP_ATTRIBUTES)}, {stack_args}) AS (attribute, value)"
    )
    funded_count = f"(sum(funded_in_30_days) + {_PRIOR_CLIENTS * base_rate!r}D)"
    # Store weights as integer millionths so that the score does not depend on summation order.
    weight = f"bigint(1e6 * (ln({funded_count} / (count(*) + {_PRIOR_CLIENTS} - {funded_count})) - {base_log_odds}))"
    scorecard = (
        unpivoted.where(is_training)
        .groupBy("attribute", "value")
        .agg(*aliased_columns(weight=weight))
    )
    return (
        lookup_join(
            unpivoted.where(f"NOT {is_training}"), scorecard, ["attribute", "value"]
        )
        .groupBy("client_id", "funded_in_30_days")
        .agg(
            *aliased_columns(
                score=f"1 / (1 + exp(-({base_log_odds} + coalesce(sum(weight), 0) / 1e6)))"
            )
        )
    )


def _fit_classifier_expr(training: DataFrame, features_col: str) -> str:
    """Fit a multinomial logistic regression of ``label`` on an array column, and return its prediction as SQL."""
    vectors = training.select(
        "label", array_to_vector(F.col(features_col)).alias("features")
    )
    model = LogisticRegression(
        family="multinomial", regParam=1e-3, maxIter=20, tol=1e-4
    ).fit(vectors)
    margins = [
        " + ".join(
            [
                f"double('{intercept}')",
                *(
                    f"{features_col}[{i}] * {weight}D"
                    for i, weight in enumerate(weights)
                ),
            ]
        )
        for intercept, weights in zip(
            model.interceptVector.toArray(),
            model.coefficientMatrix.toArray(),
            strict=True,
        )
    ]
    class_margins = ", ".join(
        f"struct({margin} AS margin, {label} AS label)"
        for label, margin in enumerate(margins)
    )
    return f"array_max(array({class_margins})).label"


def estimate_risk_categories(
    profiles: DataFrame,
    trades: DataFrame,
    holdout_condition: str = "right(client_id, 1) IN ('0', '5')",
) -> DataFrame:
    """Predict the risk category from trade sizes for trading clients whose profile has none.

    Clients matching ``holdout_condition`` are excluded from training and also scored, so accuracy can be measured.
    """
    feature_exprs = [
        "ln(count(*))",
        "avg(ln(0.01 + abs(volume_lots)))",
        "max(ln(0.01 + abs(volume_lots)))",
        "avg(log1p(abs(realized_pnl_usd)))",
        "avg(int(realized_pnl_usd < 0))",
    ]
    categories = f"array({literals(RISK_CATEGORIES)})"
    labels = profiles.selectExpr(
        "client_id",
        f"int(nullif(array_position({categories}, lower(risk_category)), 0)) - 1 AS label",
    )
    traders = (
        trades.where(IS_CLOSED)
        .groupBy("client_id")
        .agg(*aliased_columns(behaviour=f"array({', '.join(feature_exprs)})"))
    )
    clients = materialize(traders.join(labels, "client_id", "left"))
    is_training = f"label IS NOT NULL AND NOT ({holdout_condition})"
    training = clients.where(is_training)
    prediction = (
        "'medium'"
        if training.isEmpty()
        else f"get({categories}, {_fit_classifier_expr(training, 'behaviour')})"
    )
    return clients.where(f"NOT ({is_training})").select(
        "client_id",
        *aliased_columns(
            known_risk=f"get({categories}, label)", estimated_risk=prediction
        ),
    )


def _standardize_features(clients: DataFrame) -> DataFrame | None:
    """Return the z-scores of the segment measures in the array ``point``, or None if no measure varies."""
    stats_exprs = [
        f"struct(avg({name}), IF(min({name}) < max({name}), stddev_pop({name}), 0))"
        for name in SEGMENT_MEASURES
    ]
    stats = clients.selectExpr(*stats_exprs).first()
    if not any(stddev for _, stddev in stats):
        return None
    z_scores = [
        f"({name} - ({mean!r}D)) / {stddev!r}D" if stddev else "0D"
        for name, (mean, stddev) in zip(SEGMENT_MEASURES, stats, strict=True)
    ]
    return clients.selectExpr("client_id", f"array({', '.join(z_scores)}) AS point")


def _centroid_distances_expr(centroids: Sequence[Sequence[float]]) -> str:
    def distance_expr(centroid: Sequence[float]) -> str:
        return f"sqrt({' + '.join(f'pow(point[{i}] - ({float(coord)!r}D), 2)' for i, coord in enumerate(centroid))})"

    return f"array({', '.join(map(distance_expr, centroids))})"


def segments(activity: DataFrame, num_segments: int = 5) -> DataFrame:
    """Cluster funded clients into ``num_segments`` segments with k-means, capped at the number of distinct points.

    Segments are numbered from the least to the most active. ``distance`` is measured to the segment's centroid.
    """
    log_features = aliased_columns(
        **{name: f"log1p(abs({name}))" for name in SEGMENT_MEASURES}
    )
    clients = materialize(
        activity.where("is_funded_client = 1")
        .select("client_id", *log_features)
        .sortWithinPartitions("client_id")
    )
    points = _standardize_features(clients)
    if points is None:
        return clients.selectExpr("client_id", "0 AS segment", "0D AS distance")

    vectors = points.select(array_to_vector(F.col("point")).alias("features"))
    centroids = (
        KMeans(k=num_segments, seed=1, maxIter=30, tol=0.01)
        .fit(vectors)
        .clusterCenters()
    )
    mean_expr = (
        f"array({', '.join(f'avg(point[{i}])' for i in range(len(SEGMENT_MEASURES)))})"
    )
    while True:
        assigned = points.selectExpr(
            "*", f"{_centroid_distances_expr(centroids)} AS distances"
        ).selectExpr(
            "*", "int(array_position(distances, array_min(distances))) - 1 AS cluster"
        )
        agg_exprs = aliased_columns(
            mean=mean_expr,
            is_divisible="min(point) != max(point)",
            farthest="max_by(point, array_min(distances))",
        )
        clusters = sorted(
            assigned.groupBy("cluster").agg(*agg_exprs).collect(),
            key=lambda cluster: sum(cluster.mean),
        )
        splittable_clusters = [cluster for cluster in clusters if cluster.is_divisible]
        if len(clusters) == num_segments or not splittable_clusters:
            break
        # K-means can leave a cluster empty. Reseed it with the farthest point of another cluster.
        centroids = [
            *(centroids[cluster.cluster] for cluster in clusters),
            splittable_clusters[-1].farthest,
        ]

    segment_mapping = ", ".join(
        f"{cluster.cluster}, {segment}" for segment, cluster in enumerate(clusters)
    )
    return assigned.selectExpr(
        "*", f"map({segment_mapping})[cluster] AS segment"
    ).selectExpr(
        "client_id",
        "segment",
        f"{_centroid_distances_expr([cluster.mean for cluster in clusters])}[segment] AS distance",
    )
