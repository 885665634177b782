"""Test SCD Type 1 and Type 2 against a row-by-row reference model, using late, duplicate and tied CDC events."""

import random
from itertools import pairwise

import pytest
from pyspark.sql import functions as F

from smeltery.operators import scd
from smeltery.sinks.dimensions import (
    AppendedHistory,
    SequencedHistory,
    SequencedState,
    SoftDeleteState,
)
from smeltery.sinks.tables import WriteOrigin
from tests.support import assert_rows_equal, make_df, second, collect_tuples

LAYOUT = scd.ChangeLayout(keys=("key",), values=("value",), sequence="time")
COLUMNS = "batch int, key int, time timestamp, op string, value int"
BATCHES = range(3)


def generate_random_changes():
    rng = random.Random(5)
    operations = ["INSERT", "UPDATE", "UPDATE", "DELETE", "DELETE", "delete", None]
    return [
        (
            rng.choice(BATCHES),
            rng.choice([0, rng.randrange(60), rng.randrange(60)]),
            second(rng.randrange(12) * 130),
            rng.choice(operations),
            rng.choice([1, 2, 3, None]),
        )
        for _ in range(400)
    ] + [(0, None, second(1), "INSERT", 1), (0, 1, None, "INSERT", 1)]


CHANGES = generate_random_changes()


def cleaned(*batches, operations=None):
    """Return each key's valid (time, op, value) changes, deduplicated and sorted by timestamp."""
    valid_changes = [
        change[1:]
        for change in CHANGES
        if change[0] in batches and None not in change[:4]
    ]
    valid_changes = [
        change
        for change in valid_changes
        if operations is None or change[2] in operations
    ]
    by_key = {}
    for key, time, op, value in sorted(
        valid_changes, key=lambda c: (c[1], c[2] == "DELETE", c[2], c[3] or 0)
    ):
        by_key.setdefault(key, {})[time] = time, op, value
    return {key: list(by_time.values()) for key, by_time in by_key.items()}


def versions(change_log):
    return [
        (key, value, start, end, end is None, op)
        for key, changes in change_log.items()
        for (start, op, value), (end, *_) in pairwise([*changes, (None,)])
        if op != "DELETE"
    ]


def expected_current_state():
    state = {}
    for batch in BATCHES:
        for key, (*_, (time, op, value)) in cleaned(batch).items():
            if time > state[key][3] if key in state else op != "DELETE":
                state[key] = (
                    key,
                    state[key][1] if op == "DELETE" else value,
                    op == "DELETE",
                    time,
                )
    return list(state.values())


def expected_history():
    history = []
    for change_log in map(cleaned, BATCHES):
        history = [
            (
                key,
                value,
                start,
                *(
                    (change_log[key][0][0], False)
                    if is_current and key in change_log
                    else (end, is_current)
                ),
                op,
            )
            for key, value, start, end, is_current, op in history
        ] + versions(change_log)
    return history


@pytest.fixture
def changes(spark):
    return make_df(spark, COLUMNS, CHANGES)


@pytest.fixture
def applied(target, changes, spread_out):
    """Return a function that applies batches to a dimension of the given class and reads the resulting table."""

    def apply_batches(dimension_cls, batches, stream=None):
        dimension = dimension_cls(target["dimension"], LAYOUT)
        for batch in batches:
            dimension.apply(
                changes.filter(f"batch = {batch}"),
                WriteOrigin(stream=stream, batch=batch),
            )
        return dimension.table.read()

    return apply_batches


def test_soft_deletes_follow_batch_order_and_ignore_replays(applied):
    assert_rows_equal(
        applied(SoftDeleteState, [0, 1, 1, 2]).drop(scd.PROCESSED_AT),
        expected_current_state(),
    )


def test_appended_history_applies_retried_batch_once(applied):
    assert_rows_equal(
        applied(AppendedHistory, [0, 1, 1, 2], stream="feed"), expected_history()
    )


def test_closed_versions_are_not_rewritten(target, applied):
    applied(AppendedHistory, [0, 1])
    table = target["dimension"]
    is_closed = f"NOT {scd.CURRENT}"
    closed_df = table.read().filter(is_closed).withColumn("file", F.input_file_name())
    closed_before = set(collect_tuples(closed_df))
    history_df = applied(AppendedHistory, [2])
    assert closed_before and closed_before < set(
        collect_tuples(
            history_df.filter(is_closed).withColumn("file", F.input_file_name())
        )
    )
    assert (
        table.latest().rows_written + closed_df.count()
        == table.latest().row_count
        == history_df.count()
    )


def test_sequenced_dimensions_support_log_position_delete_condition_and_hot_key(
    changes, target, spread_out
):
    change_log_df = changes.filter("op IN ('UPDATE', 'DELETE')").selectExpr(
        "batch",
        "key",
        f"unix_seconds(time) + {2**62} AS position",
        "value",
        "if(op = 'DELETE', -1, NULL) AS stock",
    )
    layout = scd.ChangeLayout.of(
        change_log_df.columns,
        ["key"],
        "position",
        "stock < 0",
        left_out=["batch", "stock"],
    )
    state = SequencedState(target["state"], layout)
    history = SequencedHistory(target["history"], layout)
    for batch in (2, 0, 1, 2):
        for dimension in (state, history):
            dimension.apply(change_log_df.filter(f"batch = {batch}"))
    expected = [
        (
            key,
            value,
            *(time and int(time.timestamp()) + 2**62 for time in (start, end)),
            is_current,
        )
        for key, value, start, end, is_current, _ in versions(
            cleaned(*BATCHES, operations=("UPDATE", "DELETE"))
        )
    ]
    assert_rows_equal(history.table.read(), expected)
    assert_rows_equal(
        state.table.read(), [version[:3] for version in expected if version[4]]
    )


def test_single_pass_replay_matches_incremental_batches(changes):
    assert_rows_equal(
        scd.replay_state(changes, LAYOUT, "batch").drop(scd.PROCESSED_AT),
        expected_current_state(),
    )
    assert_rows_equal(scd.replay_history(changes, LAYOUT, "batch"), expected_history())


def test_sequenced_state_ignores_arrival_order_and_replays(applied):
    current_rows = [
        (key, value, start, op)
        for key, value, start, _, is_current, op in versions(cleaned(*BATCHES))
        if is_current
    ]
    assert_rows_equal(applied(SequencedState, [2, 0, 1, 2]), current_rows)


def test_sequenced_history_ignores_arrival_order_and_replays(applied):
    assert_rows_equal(
        applied(SequencedHistory, [2, 0, 1, 2]), versions(cleaned(*BATCHES))
    )


@pytest.mark.parametrize("instant", [second(649), second(650)])
def test_point_in_time_state_matches_history(changes, instant):
    history_df = scd.drop_tombstones(scd.build_timeline(changes, LAYOUT))
    assert_rows_equal(
        scd.get_state_as_of(changes, LAYOUT, instant),
        scd.as_of(history_df, instant).select("key", "value", scd.START),
    )


def test_audit_flags_multiple_current_versions_but_allows_gaps(spark):
    intervals = [
        ("open twice", 0, None),
        ("open twice", 900, None),
        ("gap", 0, 5),
        ("gap", 9, None),
    ]
    rows = [
        (key, second(start), second(end), end is None) for key, start, end in intervals
    ]
    history_df = make_df(
        spark,
        f"key string, {scd.START} timestamp, {scd.END} timestamp, {scd.CURRENT} boolean",
        rows,
    )
    assert_rows_equal(
        scd.audit_history(history_df, ["key"]), [("open twice", 2, 2, 0, 0, 2)]
    )
