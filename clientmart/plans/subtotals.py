"""Per-client partial aggregates that can be merged incrementally without losing precision."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame

from clientmart.functions.money import split_sum, combine_split_sum
from clientmart.functions.sql import aliased_columns
from clientmart.plans.gold import IS_CLOSED, IS_COMPLETED

_MERGE_AGGREGATES = {
    "fact_count": "sum",
    "whole": "sum",
    "fraction": "sum",
    "first_date": "min",
    "last_date": "max",
}


@dataclass(frozen=True)
class SubtotalSpec:
    """Definition of a per-client subtotal ``table`` over the ``fact_table`` rows matching the ``counted`` predicate."""

    table: str
    fact_table: str
    counted: str
    fact_name: str
    amount: str
    total_name: str

    def of(self, facts: DataFrame) -> DataFrame:
        """Aggregate the given facts into per-client subtotals."""
        (whole, fraction), date_column = (
            split_sum(self.amount),
            f"{self.fact_name}_date",
        )
        aggregates = dict(
            zip(
                _MERGE_AGGREGATES,
                [
                    "count(*)",
                    whole,
                    fraction,
                    f"min({date_column})",
                    f"max({date_column})",
                ],
                strict=True,
            )
        )
        return (
            facts.where(self.counted)
            .groupBy("client_id")
            .agg(*aliased_columns(**aggregates))
        )

    def published(self, subtotals: DataFrame) -> DataFrame:
        """Convert subtotals to the published schema, with amounts rounded to cents and fact-specific column names."""
        return subtotals.selectExpr(
            "client_id",
            f"fact_count AS total_{self.fact_name}_count",
            f"{combine_split_sum('whole', 'fraction')} AS {self.total_name}",
            f"first_date AS first_{self.fact_name}_date",
            f"last_date AS last_{self.fact_name}_date",
        )


def merge_subtotals(subtotals: DataFrame) -> DataFrame:
    """Merge subtotals into one row per client, equivalent to aggregating all the underlying facts."""
    return subtotals.groupBy("client_id").agg(
        *aliased_columns(
            **{
                name: f"{agg_func}({name})"
                for name, agg_func in _MERGE_AGGREGATES.items()
            }
        )
    )


DEPOSIT_SUBTOTALS = SubtotalSpec(
    "client_deposit_subtotals",
    "fact_deposit",
    IS_COMPLETED,
    "deposit",
    "amount_usd",
    "total_deposit_amount_usd",
)
TRADE_SUBTOTALS = SubtotalSpec(
    "client_trade_subtotals",
    "fact_trade",
    IS_CLOSED,
    "trade",
    "realized_pnl_usd",
    "total_realized_pnl_usd",
)
ACTIVITY_SUBTOTALS = (DEPOSIT_SUBTOTALS, TRADE_SUBTOTALS)
