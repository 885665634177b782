"""Test type conversions, exact arithmetic, date helpers and masking. Emails and malformed inputs are synthetic."""

import random
from datetime import date
from decimal import ROUND_HALF_UP, Decimal

import pytest
from pyspark.sql import functions as F

from smeltery.functions import conversion, dates, exact
from smeltery.functions.labels import label_by_membership, label_by_threshold
from smeltery.functions.masking import mask_email
from smeltery.functions.sketches import distinct_sketch
from tests.support import (
    assert_rows_equal,
    evaluate_column_function,
    make_df,
    second,
    collect_tuples,
    parse_utc,
)

CONVERSION_CASES = {
    conversion.to_integer: (
        {"7": 7, " -07 ": -7, "+2147483647": 2**31 - 1},
        ["2147483648", "2.5", "2.0", "1e3", "3 pcs", "٣", "+"],
    ),
    conversion.to_double: (
        {"1.5": 1.5, " 7. ": 7.0, "-.5": -0.5, "1.25E2": 125.0, "1" + "0" * 150: 1e150},
        [
            "NaN",
            "Infinity",
            "1e999",
            "9" * 400,
            "$5",
            "1,5",
            "1.2.3",
            ".",
            "10d",
            "0x1p3",
        ],
    ),
    conversion.to_timestamp: (
        {
            "2025-03-01": parse_utc("2025-03-01"),
            " 2025-03-01 10:20:30 ": parse_utc("2025-03-01 10:20:30"),
            "2025-03-01T10:20:30.125Z": parse_utc("2025-03-01 10:20:30.125"),
            "2025-03-01T01:00:00+05:30": parse_utc("2025-02-28 19:30"),
        },
        [
            "2025-02-30",
            "01/03/2025",
            "now",
            "10:00:00",
            "2025-03-01 24:00:00",
            "0000-01-01",
        ],
    ),
    conversion.to_boolean: ({"true": True, " false ": False}, ["yes", "1", "TRUE"]),
}


@pytest.mark.parametrize("zone, ansi", [("UTC", True), ("America/St_Johns", False)])
@pytest.mark.parametrize("convert", CONVERSION_CASES)
def test_conversions_parse_supported_formats_and_return_null_otherwise(
    spark, convert, zone, ansi
):
    session = spark.newSession()
    session.conf.set("spark.sql.session.timeZone", zone)
    session.conf.set("spark.sql.ansi.enabled", ansi)
    valid_cases, invalid_inputs = CONVERSION_CASES[convert]
    expected = valid_cases | dict.fromkeys([*invalid_inputs, "", None])
    assert (
        dict(
            zip(
                expected, evaluate_column_function(session, convert, "string", expected)
            )
        )
        == expected
    )


def test_sums_and_means_match_decimal_arithmetic(spark):
    rng = random.Random(1)
    groups = [
        [Decimal(rng.randint(-999, 99_999)) / 1000 for _ in range(rng.randint(1, 4))]
        for _ in range(500)
    ]

    def round_to_cents(value):
        return float(value.quantize(Decimal("0.01"), ROUND_HALF_UP))

    df = make_df(
        spark,
        "id int, amount double",
        [(id_, float(x)) for id_, group in enumerate(groups) for x in group],
    )
    assert_rows_equal(
        df.repartition(3)
        .groupBy("id")
        .agg(exact.total("amount"), exact.mean("amount")),
        [
            (id_, round_to_cents(sum(group)), round_to_cents(sum(group) / len(group)))
            for id_, group in enumerate(groups)
        ],
    )


def test_sums_and_means_handle_very_large_amounts_without_overflow(spark):
    df = make_df(spark, "amount double", [(1e30,), (1e30,), (1.0,), (1.0,), (None,)])
    assert collect_tuples(df.agg(exact.total("amount"), exact.mean("amount"))) == [
        (2e30, 5e29)
    ]


def test_ratio_rounds_halves_away_from_zero(spark):
    df = make_df(
        spark, "top int, bottom int", [(1, 8), (-1, 8), (0, 8), (1, 0), (None, 1)]
    )
    assert collect_tuples(df.select(exact.ratio("top", "bottom", 2))) == [
        (0.13,),
        (-0.13,),
        (0.0,),
        (None,),
        (None,),
    ]


def test_date_conversions_use_utc(spark):
    timestamps = [
        second(-1),
        parse_utc("2025-12-31 23:59:59.999"),
        parse_utc("2026-01-01"),
    ]
    utc_dates = [date(1969, 12, 31), date(2025, 12, 31), date(2026, 1, 1)]
    assert (
        evaluate_column_function(spark, dates.utc_day, "timestamp", timestamps)
        == utc_dates
    )
    assert (
        evaluate_column_function(spark, dates.utc_midnight, "date", utc_dates[2:])
        == timestamps[2:]
    )


def test_epoch_millis_are_exact_or_null(spark):
    expected = [parse_utc("1970-01-01 00:00:01.001"), None, None]
    assert (
        evaluate_column_function(
            spark, dates.from_epoch_millis, "bigint", [1001, 2**62, None]
        )
        == expected
    )


def test_labels_use_default_for_null(spark):
    bands = evaluate_column_function(
        spark,
        lambda value: label_by_threshold(value, {"M": 10, "H": 20}, "L"),
        "int",
        [9, 10, 20, None],
    )
    groups = evaluate_column_function(
        spark,
        lambda value: label_by_membership(value, {"A": ["a"]}, "other"),
        "string",
        ["a", "A", None],
    )
    assert (bands, groups) == (["L", "M", "H", "L"], ["A", "other", "other"])


def test_email_mask(spark):
    expected = {
        "ada@shop.example": "ad***@shop.example",
        "a@b@c": "a@***@b",
        "😀é!": "😀é***@",
        "": "***@",
        None: None,
    }
    assert evaluate_column_function(spark, mask_email, "string", expected) == list(
        expected.values()
    )


def test_distinct_sketch_counts_empty_string_but_not_null(spark):
    def estimate_distinct_count(value):
        return F.hll_sketch_estimate(distinct_sketch(value))

    assert evaluate_column_function(
        spark, estimate_distinct_count, "string", ["", "a", "a", None]
    ) == [2]
