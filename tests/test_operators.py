"""Schema shaping, deduplication, merges, data quality rules and access policies."""

import pytest
from pyspark.sql import functions as F
from pyspark.sql.types import DataType

from smeltery.operators import merge, quality
from smeltery.operators.dedup import keep_latest, find_duplicate_keys
from smeltery.operators.merge import MergeClause, source_col, target_col
from smeltery.operators.policies import Policy, Restriction
from smeltery.operators.quality import Rule, one_of, positive, present
from smeltery.operators.shaping import conform_to_schema, flatten_fields
from tests.support import assert_rows_equal, make_df, collect_tuples


def test_conform_reorders_casts_and_adds_columns(spark):
    df = conform_to_schema(
        make_df(spark, "other int, n string", [(1, "5"), (2, "x")]),
        DataType.fromDDL("n int, absent double"),
    )
    assert df.dtypes == [("n", "int"), ("absent", "double"), ("other", "int")]
    assert collect_tuples(df) == [(5, None, 1), (None, None, 2)]


def test_strict_conform_reports_invalid_value_and_accepts_null(spark):
    schema = DataType.fromDDL("n int")
    assert collect_tuples(
        conform_to_schema(make_df(spark, "n string", [(None,)]), schema, strict=True)
    ) == [(None,)]
    with pytest.raises(Exception, match="n is not a valid int: x"):
        conform_to_schema(
            make_df(spark, "n string", [("x",)]), schema, strict=True
        ).collect()


def test_flatten_fields_skips_paths_missing_from_schema(spark):
    df = make_df(
        spark, "id int, user struct<name string>", [(1, {"name": "a"}), (2, None)]
    )
    flattened_df = flatten_fields(
        df, {"who": "user.name", "age": "user.age", "deep": "user.name.first"}
    )
    assert (flattened_df.columns, collect_tuples(flattened_df)) == (
        ["id", "who"],
        [(1, "a"), (2, None)],
    )


def test_keep_latest_breaks_ties_by_value_in_any_input_order(spark):
    rows = [
        ("a", 1, "z"),
        ("a", 2, None),
        ("a", 2, "b"),
        ("a", 2, "c"),
        ("a", None, "zz"),
        (None, None, None),
    ]
    for input_rows in (rows, rows[::-1] * 2):
        latest_df = keep_latest(
            make_df(spark, "key string, version int, value string", input_rows),
            ["key"],
            ["version"],
        )
        assert_rows_equal(latest_df, [("a", 2, "c"), (None, None, None)])


def test_keep_latest_preserves_non_orderable_columns(spark):
    df = spark.range(3).selectExpr("0 AS key", "id", "map('n', id) AS `odd.name`")
    assert keep_latest(df, ["key"], ["id"], copies=F.count("*")).first() == (
        0,
        2,
        {"n": 2},
        3,
    )


def test_null_keys_are_not_duplicates(spark):
    keys_df = make_df(spark, "key string", [("a",), ("a",), ("A",), (None,), (None,)])
    assert collect_tuples(find_duplicate_keys(keys_df, ["key"])) == [("a", 2)]


@pytest.fixture
def stock(spark):
    return lambda *rows: make_df(spark, "item string, units int", rows)


def test_upsert_matches_null_keys(stock):
    merged_df = merge.merge(
        stock(("a", 1), ("b", 2), (None, 3)),
        stock(("b", None), (None, 30), ("c", 4)),
        ["item"],
    )
    assert_rows_equal(merged_df, [("a", 1), ("b", None), (None, 30), ("c", 4)])


def test_merge_applies_first_matching_clause(stock):
    clauses = [
        MergeClause(
            "delete", "sold_out", target_col("units") + source_col("units") == 0
        ),
        MergeClause(
            "update",
            "adjusted",
            source_col("units") != 0,
            {"units": target_col("units") + source_col("units")},
        ),
        MergeClause("insert", "listed", source_col("units") > 0),
    ]
    target_df = stock(("a", 1), ("b", 2), ("c", 3), ("d", 4))
    source_df = stock(("a", -1), ("b", 5), ("c", None), ("e", 7), ("f", -7))
    actions = dict(
        collect_tuples(
            merge.classify_merge_actions(
                target_df, source_df, ["item"], clauses
            ).select(merge.ACTION, "units")
        )
    )
    assert set(actions) == {
        "sold_out",
        "adjusted",
        "listed",
        merge.MATCH_IGNORED,
        merge.NEW_IGNORED,
        merge.UNTOUCHED,
    }
    assert_rows_equal(
        merge.merge(target_df, source_df, ["item"], clauses),
        [("b", 7), ("c", 3), ("d", 4), ("e", 7)],
    )


def test_merge_rejects_duplicate_source_keys(stock):
    with pytest.raises(Exception, match="Several source rows for merge key"):
        merge.merge(stock(("a", 1)), stock(("a", 2), ("a", 2)), ["item"]).collect()


def test_null_fails_validation_but_counts_only_as_not_null_violation(stock):
    rules = [Rule("named", "item", present), Rule("stocked", "units", positive)]
    rules.append(Rule("known", "item", one_of(["a"]), "warn"))
    df = stock(("a", 1), ("b", 1), ("a", 0), (None, None))
    assert collect_tuples(df.select(quality.failed_rules(rules))) == [
        ("",),
        ("",),
        ("stocked",),
        ("named,stocked",),
    ]
    assert collect_tuples(df.filter(quality.is_valid(rules))) == [("a", 1), ("b", 1)]
    assert_rows_equal(
        quality.count_violations(df, rules),
        [(rule.name, 1, 4, "WARN") for rule in rules],
    )


def test_null_spike_requires_both_rate_and_count_thresholds(stock):
    df = stock(*[("good", 1)] * 15, *[("bad", None)] * 3, ("bad", 1), ("tiny", None))
    spikes_df = quality.detect_null_spikes(
        df, "item", ["units"], margin=0.1, min_rows=3
    )
    assert collect_tuples(spikes_df) == [("bad", "units", 3, 4, 0.75, 0.2)]


def test_policy_filters_evaluate_unmasked_values(stock):
    policy = Policy(
        filters=(
            Restriction(
                "item", one_of(["a"]), exempt=("admins",), only_for=("guests",)
            ),
        ),
        masks=(Restriction("item", F.upper, exempt=("admins",)),),
    )
    df = stock(("a", 1), ("b", 2))
    assert collect_tuples(policy.apply(df, ["guests"])) == [("A", 1)]
    assert collect_tuples(policy.apply(df, [])) == [("A", 1), ("B", 2)]
    assert collect_tuples(policy.apply(df, ["guests", "admins"])) == collect_tuples(df)
    assert collect_tuples(
        policy.without_mask("item").without_filters().apply(df, ["guests"])
    ) == collect_tuples(df)
    with pytest.raises(TypeError):
        policy.apply(df, "guests")
