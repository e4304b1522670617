"""Reversal matching for negative completed deposits.

Silver quarantines every negative completed deposit. It is a confirmed reversal if the same client has a completed
deposit of exactly the opposite amount, on the same date or earlier, that is not already matched to another reversal.
"""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame

from clientmart.functions.sql import case_when
from clientmart.operators.frames import union_all
from clientmart.operators.joins import lookup_join
from clientmart.operators.sequences import Sequences, following, previous, sum_before
from clientmart.operators.validation import CRITICAL, WARNING
from clientmart.plans import gold, silver
from clientmart.plans.entities import FINANCIAL_VALIDITY, Entity
from clientmart.runtime import materialize
from clientmart.settings import Settings


def negative_deposits(
    entity: Entity, bronze: DataFrame, known_clients: DataFrame, settings: Settings
) -> DataFrame:
    """Return the first row per deposit id that fails only the negative completed amount check, in the silver schema."""
    checks = tuple(
        (
            replace(check, fails=f"({check.fails}) IS NOT TRUE")
            if check.name == FINANCIAL_VALIDITY
            else check
        )
        for check in entity.checks
    )
    candidates = bronze.where("contains(amount_usd, '-')")
    return silver.accepted(
        replace(entity, checks=checks), candidates, known_clients, settings
    )


def net_deposits(deposits: DataFrame, negatives: DataFrame) -> DataFrame:
    """Union completed deposits with quarantined negative deposits and classify each entry.

    ``entry_type`` is ``deposit``, ``reversed_deposit``, ``reversal`` or ``unproven_negative``. A reversal and its
    deposit reference each other in ``paired_deposit_id``. ``net_amount_usd`` is the row's contribution to the
    client's funds, which is zero for an unmatched negative. A negative whose id exists in the fact table has been
    corrected and is excluded.

    For each client and absolute amount, deposits and reversals are matched like balanced parentheses. A running
    count gives each entry its nesting depth, and a reversal cancels the previous entry at the same depth, which
    is the latest unmatched deposit. This gives a one-to-one match without generating candidate pairs.
    """
    columns = ["deposit_id", "client_id", "deposit_date", "amount_usd", "source_system"]
    entries = union_all(
        [
            deposits.where(gold.IS_COMPLETED),
            negatives.join(deposits, "deposit_id", "left_anti"),
        ]
    )
    # Sort by date, deposits first. The hash spreads entries within a date, so a skewed date can also be split.
    sort_key = "shiftleft(unix_date(deposit_date) * 2L + int(amount_usd < 0), 32) + crc32(deposit_id)"
    entries = materialize(
        entries.selectExpr(
            *columns,
            "abs(amount_usd) AS size",
            "IF(amount_usd < 0, -1, 1) AS step",
            f"{sort_key} AS position",
        )
    )
    order_by = ["position", "deposit_id"]
    running_counts = Sequences.of(
        entries, ["client_id", "size"], order_by
    ).with_running(open_before=sum_before("step"))
    with_depth = running_counts.rows.selectExpr(
        "*", "open_before + greatest(step, 0) AS depth"
    )
    with_neighbours = Sequences.of(
        with_depth, ["client_id", "size", "depth"], order_by
    ).with_running(opened_by=previous("deposit_id"), closed_by=following("deposit_id"))
    entry_type_cases = {
        "step > 0 AND closed_by IS NULL": "'deposit'",
        "step > 0": "'reversed_deposit'",
        "opened_by IS NULL": "'unproven_negative'",
    }
    return with_neighbours.rows.selectExpr(
        *columns,
        f"""{case_when(entry_type_cases, "'reversal'")} AS entry_type""",
        "IF(step > 0, closed_by, opened_by) AS paired_deposit_id",
        "IF(step < 0 AND opened_by IS NULL, 0, amount_usd) AS net_amount_usd",
    )


def reclassify_quarantine(quarantine: DataFrame, netted: DataFrame) -> DataFrame:
    """Return quarantined negative deposits, marked as warnings if ``netted`` confirms a reversal, else critical."""
    reversals = netted.where("entry_type = 'reversal'").selectExpr(
        "deposit_id AS business_key", "true AS is_proven"
    )
    negatives = lookup_join(
        quarantine.where(f"dq_check = '{FINANCIAL_VALIDITY}'"),
        reversals,
        ["business_key"],
    )
    severity = f"IF(is_proven, '{WARNING}', '{CRITICAL}') AS severity"
    return negatives.selectExpr(
        *(severity if name == "severity" else name for name in quarantine.columns)
    )
