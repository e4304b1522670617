"""Test the generic operators against row-by-row reference implementations in plain Python."""

from __future__ import annotations

import random
from collections import defaultdict
from datetime import date, timedelta
from itertools import pairwise

import pytest

from clientmart.functions.sql import aliased_columns
from clientmart.operators import sequences
from clientmart.operators.asof import asof_join_facts
from clientmart.operators.changes import compare
from clientmart.operators.components import connected_components
from clientmart.operators.history import (
    find_broken_links,
    build_history,
    latest_state,
    count_period_defects,
)
from clientmart.operators.sequences import MAX_WINDOW_ROWS_SETTING, Sequences
from clientmart.operators.validation import (
    IS_DUPLICATE_KEY,
    Check,
    DataQualityError,
    failing_rows,
    verify_table,
)
from tests.support.compare import (
    assert_same_rows,
    collect_records,
    collect_sorted_tuples,
)
from tests.support.inputs import make_df, utc

HISTORY_SCHEMA = "key STRING, version_no BIGINT, effective_from TIMESTAMP, effective_to TIMESTAMP, is_current INT"


@pytest.fixture
def chance():
    return random.Random(5)


@pytest.fixture(params=[False, True], ids=["whole", "cut"])
def is_cut(request, configure):
    """Run a test with plain windows, and again with hot keys split into blocks."""
    configure({MAX_WINDOW_ROWS_SETTING: 25 if request.param else 10**6})
    return request.param


def random_skewed_key(rng):
    return rng.choice(["hot", "hot", "warm", f"cold{rng.randrange(20)}"])


def random_timestamp(rng):
    return utc(2026, 3, rng.randint(1, 12), rng.choice([0, 0, 13]))


def group_by_key(rows):
    groups = defaultdict(list)
    for row in rows:
        groups[row[0]].append(row)
    return groups


@pytest.mark.parametrize(
    "order",
    [("odd", "repeat", "big"), ("repeat", "big", "odd"), ("big", "odd", "repeat")],
)
def test_first_failing_check_is_reported_and_duplicate_check_ignores_rejected_rows(
    spark, chance, order
):
    rows = [
        (random_skewed_key(chance), position, chance.randrange(10))
        for position in range(200)
    ]
    accepted_keys, expected = set(), []
    for key, position, value in rows:
        fails_check = {
            "odd": value % 2,
            "repeat": key in accepted_keys,
            "big": value > 5,
        }
        if failed_checks := [name for name in order if fails_check[name]]:
            expected.append((position, failed_checks[0]))
        else:
            accepted_keys.add(key)
    conditions = {
        "odd": "value % 2 = 1",
        "repeat": IS_DUPLICATE_KEY,
        "big": "value > 5",
    }
    checks = [Check(name, "critical", conditions[name], "") for name in order]
    shuffled_df = make_df(
        spark, "key STRING, position INT, value INT", chance.sample(rows, len(rows))
    )
    assert (
        collect_sorted_tuples(
            failing_rows(shuffled_df, checks, "key", ["position"]),
            "position",
            "dq_check",
        )
        == expected
    )


@pytest.mark.parametrize("bad_row", [("a", 2), (None, 2), ("c", None)])
def test_verify_table_rejects_duplicate_keys_and_nulls(spark, bad_row):
    valid_rows = [("a", 1), ("b", 1)]
    verify_table(
        "table", make_df(spark, "key STRING, value INT", valid_rows), ["key"], ["value"]
    )
    with pytest.raises(DataQualityError):
        verify_table(
            "table",
            make_df(spark, "key STRING, value INT", [*valid_rows, bad_row]),
            ["key"],
            ["value"],
        )


def test_running_values_cover_all_other_rows_with_same_key(spark, chance, is_cut):
    positions = [-(2**63), 2**63 - 1, 2**63 - 2, *chance.sample(range(10**6), 400)]
    rows = [
        (
            random_skewed_key(chance),
            position,
            chance.randrange(99) if chance.random() < 0.1 else None,
        )
        for position in positions
    ]
    expected = []
    for group in group_by_key(sorted(rows, key=lambda row: row[1])).values():
        for index, (_, position, _) in enumerate(group):
            before, after = (
                [row[2] for row in frame if row[2] is not None]
                for frame in (group[:index], group[index + 1 :])
            )
            nearest = (before[-1] if before else None, after[0] if after else None)
            expected.append(
                (
                    position,
                    *nearest,
                    sum(before),
                    max(before, default=None),
                    min(after, default=None),
                )
            )

    ordered = Sequences.of(
        make_df(spark, "key STRING, place BIGINT, value INT", rows), ["key"], ["place"]
    )
    window_funcs = (
        sequences.previous,
        sequences.following,
        sequences.sum_before,
        sequences.max_before,
        sequences.min_after,
    )
    columns = {f"{func.__name__}_value": func("value") for func in window_funcs}
    assert ordered.is_cut == is_cut
    assert collect_sorted_tuples(
        ordered.with_running(**columns).rows, "place", *columns
    ) == sorted(expected)


def test_history_and_latest_state_match_sequential_event_replay(spark, chance, is_cut):
    events = [
        (
            random_skewed_key(chance),
            lsn,
            random_timestamp(chance),
            chance.choice([*[None] * 9, "a", "b"]),
            chance.choice([None, 1, 1, 1, 2]),
        )
        for lsn in range(-50, 350)
    ]
    initial_states = [
        (key, random_timestamp(chance), "a", 1)
        for key in (*group_by_key(events), "quiet")
    ]
    expected_history, expected_latest = [], []
    for key, *state in initial_states:
        versions = [state]
        last_non_null = (None, None, None)
        for _, lsn, time, colour, size in group_by_key(events)[key]:
            state = [time, colour or state[1], size or state[2]]
            last_non_null = (lsn, colour or last_non_null[1], size or last_non_null[2])
            if state[1:] != versions[-1][1:]:
                versions.append(state)
        for version_no, (version, next_version) in enumerate(
            pairwise([*versions, [None]]), 1
        ):
            values = dict(
                zip(("effective_from", "colour", "size"), version, strict=True)
            )
            period = {
                "effective_to": next_version[0],
                "is_current": int(next_version[0] is None),
            }
            expected_history.append(
                {"key": key, "version_no": version_no, **values, **period}
            )
        expected_latest += [(key, *last_non_null)] if key != "quiet" else []

    events_df = make_df(
        spark,
        "key STRING, lsn BIGINT, time TIMESTAMP, colour STRING, size INT",
        chance.sample(events, len(events)),
    )
    base_df = make_df(
        spark, "key STRING, time TIMESTAMP, colour STRING, size INT", initial_states
    )
    assert_same_rows(
        build_history(events_df, "key", "lsn", "time", ["colour", "size"], base_df),
        expected_history,
        ignore=["lsn"],
    )
    assert collect_sorted_tuples(
        latest_state(events_df, "key", "lsn", ["colour", "size"]), "*"
    ) == sorted(expected_latest)


def test_history_lists_changed_attributes_and_treats_nan_as_a_value(spark):
    values = [
        (None, None),
        (float("nan"), ""),
        (float("nan"), ""),
        (None, " "),
        (1.0, None),
    ]
    events = [("k", lsn, utc(2026, 1, 1), *pair) for lsn, pair in enumerate(values)]
    events_df = make_df(
        spark, "key STRING, lsn BIGINT, time TIMESTAMP, b DOUBLE, a STRING", events
    )
    history_df = build_history(
        events_df, "key", "lsn", "time", ["b", "a"], name_changes=True
    )
    assert collect_sorted_tuples(
        history_df, "version_no", "lsn", "changed_attributes"
    ) == [(1, 1, "a,b"), (2, 3, "a"), (3, 4, "b")]


def test_history_planning_scales_to_many_attributes_with_hot_key(spark, is_cut):
    attributes = {f"a{i}": f"IF(id % 50 = {i}, id DIV 100, NULL)" for i in range(50)}
    events_df = spark.range(200).select(
        *aliased_columns(
            key="'hot'", lsn="id", time="timestamp_seconds(id)", **attributes
        )
    )
    history_df = build_history(
        events_df, "key", "lsn", "time", list(attributes), name_changes=True
    )
    change_lsns = [*range(50), *range(100, 150)]
    expected = [
        (version, f"a{lsn % 50}", lsn // 100)
        for version, lsn in enumerate(change_lsns, 1)
    ]
    assert (
        sorted(
            (row["version_no"], row["changed_attributes"], row["a0"])
            for row in collect_records(history_df)
        )
        == expected
    )


def test_find_broken_links_detects_every_defect_type(spark):
    day1, day2, day3 = (utc(2026, 1, day) for day in (1, 2, 3))
    timelines = {
        "sound": [(1, day2, day1, 0), (2, day1, day1, 0), (3, day1, None, 1)],
        "gap in time": [(1, day1, day2, 0), (2, day3, None, 1)],
        "gap in versions": [(1, day1, day2, 0), (3, day2, None, 1)],
        "no first version": [(2, day1, None, 1)],
        "no current row": [(1, day1, day2, 0)],
        "two current rows": [(1, day1, None, 1), (2, day2, None, 1)],
        "repeated row": [(1, day1, None, 1), (1, day1, None, 1)],
        "wrong flag": [(1, day1, None, 0)],
    }
    history_df = make_df(
        spark,
        HISTORY_SCHEMA,
        [(key, *row) for key, rows in timelines.items() for row in rows],
    )
    assert {
        key
        for (key,) in collect_sorted_tuples(find_broken_links(history_df, "key"), "key")
    } == timelines.keys() - {"sound"}


def test_period_defect_counts_match_brute_force_comparison(spark, chance, is_cut):
    starts = [utc(2026, 1, 1) + timedelta(chance.randrange(400)) for _ in range(300)]
    periods = [
        (
            random_skewed_key(chance),
            start,
            start + timedelta(chance.choice([-1, 0, 1, 1, 2, 3])),
        )
        for start in starts
    ]
    periods += [
        ("hot", utc(2026, 3, 1), utc(2026, 6, 1)),
        ("warm", utc(2026, 11, 1), None),
        ("alone", starts[0], None),
    ]
    expected = []
    for key, group in group_by_key(periods).items():
        intervals = [(start, end or utc(9999, 1, 1)) for _, start, end in group]
        overlapping = [
            interval
            for interval in intervals
            if sum(
                max(interval[0], start) < min(interval[1], end)
                for start, end in intervals
            )
            > 1
        ]
        num_inverted = sum(end < start for start, end in intervals)
        num_empty = sum(end == start for start, end in intervals)
        expected.append(
            (key, len(intervals), num_inverted, num_empty, len(overlapping))
        )
    history_df = make_df(
        spark, "key STRING, effective_from TIMESTAMP, effective_to TIMESTAMP", periods
    )
    assert collect_sorted_tuples(
        count_period_defects(history_df, ["key"]), "*"
    ) == sorted(expected)


def test_asof_join_selects_highest_version_effective_by_midnight(spark, chance):
    versions = [
        (
            random_skewed_key(chance),
            version_no,
            random_timestamp(chance),
            chance.choice([None, "a"]),
        )
        for version_no in range(60)
    ]
    facts = [
        (
            fact_id,
            random_skewed_key(chance),
            date(2026, 2, 27) + timedelta(chance.randrange(16)),
        )
        for fact_id in range(300)
    ]
    expected = []
    for fact_id, key, day in facts:
        candidates = [
            (version_no, state)
            for _, version_no, start, state in group_by_key(versions)[key]
            if start <= utc(day.year, day.month, day.day)
        ]
        expected.append((fact_id, *max(candidates, default=(None, None))))
    history_df = make_df(
        spark,
        "key STRING, version_no BIGINT, effective_from TIMESTAMP, state STRING",
        versions,
    )
    result_df = asof_join_facts(
        make_df(spark, "id INT, key STRING, day DATE", facts),
        history_df,
        "key",
        "day",
        ["state"],
    )
    assert collect_sorted_tuples(result_df, "id", "version_no", "state") == expected


def test_connected_components_handles_long_chains_large_groups_and_cycles(
    spark, chance
):
    nodes = chance.sample(range(1000, 3000), 2000)
    groups = [
        *pairwise(range(200)),
        *pairwise(nodes[:300]),
        nodes[300:1300],
        *(chance.sample(nodes[1290:], 2) for _ in range(400)),
    ]
    component_by_node = {node: {node} for group in groups for node in group}
    for group in groups:
        merged = set().union(*(component_by_node[node] for node in group))
        component_by_node.update(dict.fromkeys(merged, merged))
    expected = sorted(
        (node, min(members))
        for node, members in component_by_node.items()
        if node != min(members)
    )
    memberships_df = make_df(
        spark,
        "node INT, group INT",
        [(node, group_id) for group_id, group in enumerate(groups) for node in group],
    )
    assert (
        collect_sorted_tuples(connected_components(memberships_df), "node", "root")
        == expected
    )


def test_compare_treats_nulls_as_equal(spark):
    before_df = make_df(
        spark, "key INT, value STRING", [(1, None), (2, None), (3, None)]
    )
    after_df = make_df(spark, "key INT, value STRING", [(1, None), (2, "x"), (4, None)])
    changes = collect_sorted_tuples(
        compare(before_df, after_df, ["key"]), "key", "change_type"
    )
    assert changes == [
        (1, "unchanged"),
        (2, "updated"),
        (3, "removed"),
        (4, "inserted"),
    ]
