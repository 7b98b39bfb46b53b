"""Tests for column expressions."""

from datetime import date, datetime, timezone

from pyspark.sql import Column
from pyspark.sql import functions as F

from shoptally.functions.areas import clean_area, legacy_area
from shoptally.functions.keys import concat_key, parse_count, rank_key
from shoptally.functions.utc import (
    DAY,
    parse_utc_time,
    add_duration,
    utc_date,
    utc_week,
)
from shoptally.plans.rankings.areas import order_by_share_desc
from tests.shops import NBSP, at, make_df


def evaluate_expression(
    spark, expression: Column, values, data_type: str = "string"
) -> dict:
    """Evaluate the expression over column ``x`` and map each input value to its result."""
    result = (
        make_df(spark, [(value,) for value in values], f"x {data_type}")
        .select(expression)
        .toArrow()
    )
    return dict(zip(values, result.column(0).to_pylist()))


def test_clean_area_removes_every_nbsp_and_preserves_other_characters(spark):
    expected = {
        f"{NBSP}N{NBSP}{NBSP}o{NBSP}": "No",
        f"N{NBSP}+": "N+",
        " n ": " n ",
        NBSP: "",
        None: None,
    }
    assert evaluate_expression(spark, clean_area("x"), expected) == expected


def test_legacy_area_removes_only_nbsp_plus_sequences_in_one_pass(spark):
    expected = {
        f"N{NBSP}": f"N{NBSP}",
        f"N{NBSP}+": "N",
        f"{NBSP}{NBSP}++": f"{NBSP}+",
        None: None,
    }
    assert evaluate_expression(spark, legacy_area("x"), expected) == expected


def test_row_keys(spark):
    assert evaluate_expression(spark, rank_key("x"), [2, 10], "bigint") == {
        2: "row_key_top2",
        10: "row_key_top10",
    }
    assert evaluate_expression(spark, concat_key("x", "x"), ["a", "", None]) == {
        "a": "aa",
        "": "",
        None: "nullnull",
    }


def test_parse_count_accepts_only_ascii_int64_with_optional_minus(spark):
    invalid_values = ["", "-", "+1", " 1", "1\n", "1.0", "1e3", "٣", str(2**63), None]
    expected = {
        "007": 7,
        "-0": 0,
        "0" * 30 + "1": 1,
        str(-(2**63)): -(2**63),
    } | dict.fromkeys(invalid_values)
    assert evaluate_expression(spark, parse_count(F.col("x")), expected) == expected


def test_parse_utc_time_requires_exact_format(spark):
    invalid_values = [
        "2025-02-30 00:00:00",
        "2025-03-09 24:00:00",
        "2025-03-09 23:59:60",
        "2025-3-9 1:02:03",
        None,
    ]
    invalid_values += [
        "2025-03-09T01:02:03",
        "2025-03-09 01:02:03.5",
        " 2025-03-09 01:02:03",
        "2025-03-09",
    ]
    expected = {"2025-03-09 02:30:00": at(days=6, hours=2.5)} | dict.fromkeys(
        invalid_values
    )
    assert evaluate_expression(spark, parse_utc_time(F.col("x")), expected) == expected


def test_date_and_week_boundaries_are_midnight_utc(spark):
    times = [
        at(),
        at(microseconds=-1),
        datetime(1969, 12, 31, 23, 59, 59, 1, timezone.utc),
    ]
    dates = [date(2025, 3, 3), date(2025, 3, 2), date(1969, 12, 31)]
    weeks = [date(2025, 3, 3), date(2025, 2, 24), date(1969, 12, 29)]
    assert (
        list(evaluate_expression(spark, utc_date("x"), times, "timestamp").values())
        == dates
    )
    assert (
        list(evaluate_expression(spark, utc_week("x"), times, "timestamp").values())
        == weeks
    )


def test_day_duration_is_24_hours_across_dst_transition(spark):
    assert evaluate_expression(
        spark, add_duration("x", DAY), [at(days=6)], "timestamp"
    ) == {at(days=6): at(days=7)}


def test_share_ordering_is_exact_beyond_double_precision(spark):
    shares = [(10**12 - 1, 10**12), (10**12, 10**12 + 1), (1, 1), (1, 3)]
    assert shares[0][0] / shares[0][1] == shares[1][0] / shares[1][1]
    sorted_df = make_df(spark, shares, "part bigint, whole bigint").orderBy(
        *order_by_share_desc(F.col("part"), F.col("whole"))
    )
    assert list(map(tuple, sorted_df.collect())) == [
        shares[2],
        shares[1],
        shares[0],
        shares[3],
    ]
