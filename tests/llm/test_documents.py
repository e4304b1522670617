from __future__ import annotations

import pytest

from clientmart.llm.documents import (
    BROADCAST_BYTES_SETTING,
    BROADCAST_ROWS_SETTING,
    broadcast_if_small,
)


@pytest.mark.parametrize(
    ("n_rows", "width", "is_broadcast"),
    [(0, 1, True), (10, 1, True), (11, 1, False), (2, 1000, False)],
    ids=["empty", "small", "too_many_rows", "too_wide_rows"],
)
def test_broadcasts_only_tables_within_row_and_byte_limits(
    spark, configure, capsys, n_rows, width, is_broadcast
):
    configure(
        {
            BROADCAST_ROWS_SETTING: 10,
            BROADCAST_BYTES_SETTING: 1000,
            "spark.sql.autoBroadcastJoinThreshold": -1,
        }
    )
    lookup_df = spark.range(n_rows).selectExpr(
        "id", f"array(repeat('x', {width})) AS names"
    )
    spark.range(100).join(broadcast_if_small(lookup_df), "id").explain()
    assert ("Broadcast" in capsys.readouterr().out) == is_broadcast
