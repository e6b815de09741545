"""Tests for each data quality check on valid and invalid input, and for the quality report."""

from datetime import date

import pytest

from lakemarts.operators.counted import WEIGHT_COLUMN
from lakemarts.quality import comparisons, groups, rows, sequences
from lakemarts.quality.report import (
    RULES,
    Check,
    checks_from_toml,
    list_violations,
    quality_report,
)
from tests.support import parse_timestamp, make_df, collect_sorted_tuples

NOW = parse_timestamp("2026-07-01 10:00")


@pytest.fixture
def numbers(spark):
    """Return a factory for DataFrames with one nullable integer column, ``v``."""
    return lambda *values: make_df(spark, "v int", [(value,) for value in values])


@pytest.fixture
def grouped(spark):
    data = [("a", 1), ("a", 1), ("a", None), ("b", None), ("c", 1), ("c", 2), (None, 3)]
    return make_df(spark, "g string, v int", data)


def count_row_occurrences(df):
    return df.groupBy(*df.columns).count().withColumnRenamed("count", WEIGHT_COLUMN)


def test_not_null(numbers):
    assert collect_sorted_tuples(rows.not_null(numbers(1, None, None), "v")) == [
        (None,),
        (None,),
    ]


def test_expression_is_true_ignores_nulls(numbers):
    df = numbers(-1, 0, None)
    assert collect_sorted_tuples(rows.expression_is_true(df, "v >= 0")) == [(-1,)]
    assert collect_sorted_tuples(
        rows.expression_is_true(df, "< 0 OR v > 5", column="v")
    ) == [(0,)]


@pytest.mark.parametrize(
    ("bounds", "outside"),
    [
        ({"min_value": 1, "max_value": 3}, []),
        ({"min_value": 1, "max_value": 3, "inclusive": False}, [(1,), (3,)]),
        ({"max_value": "4 - v"}, [(3,)]),
        ({"min_value": 2}, [(1,)]),
        ({}, []),
    ],
)
def test_accepted_range(numbers, bounds, outside):
    assert (
        collect_sorted_tuples(
            rows.accepted_range(numbers(1, 2, 3, None), "v", **bounds)
        )
        == outside
    )


def test_not_empty_string_trims_only_spaces(spark):
    df = make_df(spark, "t string", [("",), ("  ",), ("\t",), ("x",), (None,)])
    assert collect_sorted_tuples(rows.not_empty_string(df, "t")) == [("",), ("  ",)]
    assert collect_sorted_tuples(
        rows.not_empty_string(df, "t", trim_whitespace=False)
    ) == [("",)]


def test_accepted_and_not_accepted_values(numbers):
    df = numbers(1, 7, 7, None)
    assert collect_sorted_tuples(rows.accepted_values(df, "v", [1, 2])) == [(7, 2)]
    assert collect_sorted_tuples(rows.accepted_values(df, "v", [])) == [(1, 1), (7, 2)]
    assert collect_sorted_tuples(rows.not_accepted_values(df, "v", [7, 8])) == [(7,)]


def test_nulls_count_as_duplicates_only_in_unique_combination(grouped):
    assert collect_sorted_tuples(groups.unique(grouped, "v")) == [(1, 3)]
    assert collect_sorted_tuples(
        groups.unique_combination_of_columns(grouped, ["v"])
    ) == [(1, 3), (None, 2)]
    assert collect_sorted_tuples(
        groups.unique_combination_of_columns(grouped, ["g", "v"])
    ) == [("a", 1, 2)]


def test_at_least_one(grouped, numbers):
    assert collect_sorted_tuples(groups.at_least_one(grouped, "v")) == []
    assert collect_sorted_tuples(groups.at_least_one(grouped, "v", ["g"])) == [("b", 1)]
    assert collect_sorted_tuples(groups.at_least_one(numbers(), "v")) == [(0,)]


def test_not_constant_ignores_all_null_groups(grouped):
    assert collect_sorted_tuples(groups.not_constant(grouped, "v")) == []
    assert collect_sorted_tuples(groups.not_constant(grouped, "v", ["g"])) == [
        ("a", 1),
        (None, 3),
    ]


def test_not_null_proportion_has_inclusive_bounds(numbers):
    df = numbers(*range(9), None)
    assert collect_sorted_tuples(groups.not_null_proportion(df, "v", 0.9, 0.9)) == []
    assert collect_sorted_tuples(groups.not_null_proportion(df, "v", 0.91)) == [(0.9,)]
    assert collect_sorted_tuples(groups.not_null_proportion(df, "v", 0.1, 0.5)) == [
        (0.9,)
    ]
    assert collect_sorted_tuples(groups.not_null_proportion(numbers(), "v", 0.9)) == []


def test_recency(spark):
    data = [
        ("stale", parse_timestamp("2026-06-30 09:59")),
        ("fresh", parse_timestamp("2026-06-30 10:00")),
        ("never", None),
    ]
    df = make_df(spark, "g string, t timestamp_ntz", data)
    assert collect_sorted_tuples(
        groups.recency(df, "t", "day", 1, NOW, group_by=["g"])
    ) == [
        (
            "stale",
            parse_timestamp("2026-06-30 09:59"),
            parse_timestamp("2026-06-30 10:00"),
        )
    ]
    stale_by_date_df = groups.recency(
        df, "t", "day", 1, NOW, ignore_time_component=True, group_by=["g"]
    )
    assert collect_sorted_tuples(stale_by_date_df) == []
    assert collect_sorted_tuples(groups.recency(df, "t", "year", 500)) == []


@pytest.mark.parametrize(
    ("loaded", "status"),
    [
        ("2026-07-01 11:00", "pass"),
        ("2026-07-01 04:00", "pass"),
        ("2026-07-01 03:59:59.999999", "warn"),
        ("2026-06-30 10:00", "warn"),
        ("2026-06-30 09:59:59", "error"),
    ],
)
def test_source_freshness(spark, loaded, status):
    df = make_df(spark, "t timestamp_ntz", [(parse_timestamp(loaded),)])
    assert collect_sorted_tuples(groups.source_freshness(df, "t", NOW), "status") == [
        (status,)
    ]


def test_relationships(numbers, grouped):
    child_df = numbers(1, 3, 9, 9, None)
    assert collect_sorted_tuples(
        comparisons.relationships(child_df, "v", grouped, "v")
    ) == [(9,), (9,)]
    violations_df = comparisons.relationships_where(
        child_df, "v", grouped, "v", "v < 9", "g = 'a'"
    )
    assert collect_sorted_tuples(violations_df) == [(3,)]


def test_relationships_supports_self_referencing_foreign_key(spark):
    employees_df = make_df(spark, "id int, boss int", [(1, None), (2, 1), (3, 8)])
    assert collect_sorted_tuples(
        comparisons.relationships(employees_df, "boss", employees_df, "id")
    ) == [(3, 8)]


def test_cardinality_equality(numbers):
    a = numbers(1, 2, 2, 3, None)
    b = numbers(1, 2, None)
    violations_df = comparisons.cardinality_equality(a, "v", b, "v")
    assert collect_sorted_tuples(violations_df) == [(2, 1), (2, 2), (3, 1)]


def test_row_count_comparisons_do_not_match_null_keys(numbers):
    a = numbers(1, 1, 1, 2, 3, 4, None)
    b = numbers(1, 2, 3, 3, None)
    assert collect_sorted_tuples(comparisons.equal_rowcount(a, b)) == [(7, 5, 2)]
    assert collect_sorted_tuples(comparisons.equal_rowcount(a, b, ["v"])) == [
        (1, 3, 1, 2),
        (2, 1, 1, 0),
        (3, 1, 2, 1),
        (4, 1, None, None),
        (None, 1, None, None),
        (None, None, 1, None),
    ]
    deltas = collect_sorted_tuples(
        comparisons.fewer_rows_than(a, b, ["v"]), "v", "row_count_delta"
    )
    assert deltas == [(1, 2), (2, 1), (3, 0), (4, 0), (None, 0), (None, 0)]


def test_equality_uses_set_semantics(spark):
    a = make_df(
        spark, "k int, x double", [(1, 0.10004), (1, 0.10004), (None, None), (2, 0.125)]
    )
    b = make_df(spark, "X double, K int", [(0.1, 1), (None, None), (0.13, 2)])
    assert collect_sorted_tuples(comparisons.equality(a, b, precision=2)) == []
    assert collect_sorted_tuples(
        comparisons.equality(a, b, precision=0)
    ) == collect_sorted_tuples(comparisons.equality(a, b))
    assert (
        collect_sorted_tuples(comparisons.equality(a, b, exclude_columns=["x"])) == []
    )
    assert collect_sorted_tuples(comparisons.equality(a, b, precision=3)) == [
        ("a_minus_b", 2, 0.125),
        ("b_minus_a", 2, 0.13),
    ]


def test_equality_rejects_ambiguous_column_selection(numbers, grouped):
    with pytest.raises(ValueError, match="not both"):
        comparisons.equality(
            grouped, grouped, compare_columns=["v"], exclude_columns=["g"]
        )
    with pytest.raises(ValueError, match="only one of the tables"):
        comparisons.equality(numbers(1), grouped)
    assert (
        collect_sorted_tuples(
            comparisons.equality(numbers(1, 2, 3, None), grouped, ["v"])
        )
        == []
    )


def test_sequential_numbers(numbers):
    violations_df = sequences.sequential_values(
        numbers(2, 4, 4, 10, 6, None), "v", interval=2
    )
    assert collect_sorted_tuples(violations_df) == [(4, 4), (10, 6)]


def test_sequential_dates_per_group(spark):
    data = [
        ("a", date(2026, 1, 31)),
        ("a", date(2026, 2, 28)),
        (None, date(2026, 1, 1)),
    ]
    df = make_df(spark, "g string, d date", [*data, (None, date(2026, 3, 1))])
    violations_df = sequences.sequential_values(
        df, "d", datepart="month", group_by=["g"]
    )
    assert collect_sorted_tuples(violations_df) == [
        (None, date(2026, 3, 1), date(2026, 1, 1))
    ]


@pytest.mark.parametrize(
    ("options", "offending_starts"),
    [
        ({}, [5, 9]),
        ({"zero_length_range_allowed": True}, [5]),
        ({"gaps": "required", "zero_length_range_allowed": True}, [0, 5]),
        ({"gaps": "not_allowed", "zero_length_range_allowed": True}, [2, 5, 6]),
        ({"partition_by": "g", "zero_length_range_allowed": True}, []),
    ],
)
def test_mutually_exclusive_ranges(spark, options, offending_starts):
    data = [("a", 0, 2), ("a", 2, 4), ("a", 5, 7), ("b", 6, 8), ("b", 9, 9)]
    df = make_df(spark, "g string, low int, high int", data)
    violations_df = sequences.mutually_exclusive_ranges(df, "low", "high", **options)
    assert [
        start for (start,) in collect_sorted_tuples(violations_df, "lower_bound")
    ] == offending_starts


def test_ranges_with_null_bounds_or_duplicates_fail(spark):
    df = make_df(spark, "low int, high int", [(0, 1), (0, 1), (2, None), (3, 4)])
    violations_df = sequences.mutually_exclusive_ranges(df, "low", "high")
    assert collect_sorted_tuples(violations_df) == [(0, 1, 0), (2, None, 3)]
    with pytest.raises(ValueError, match="gaps"):
        sequences.mutually_exclusive_ranges(df, "low", "high", gaps="sometimes")


def test_null_lower_bound_sorts_last_and_also_fails_preceding_range(spark):
    df = make_df(spark, "low int, high int", [(None, 1), (0, 1), (3, 4)])
    violations_df = sequences.mutually_exclusive_ranges(df, "low", "high")
    assert collect_sorted_tuples(violations_df) == [(3, 4, None), (None, 1, None)]


def test_missing_dates_handles_any_date_range(spark):
    def find_missing_dates(*dates):
        return collect_sorted_tuples(
            sequences.missing_dates(
                make_df(spark, "d date", [(d,) for d in dates]), "d"
            )
        )

    january_dates = [date(2026, 1, day) for day in (1, 2, 4)]
    assert find_missing_dates(*january_dates, None) == [
        (parse_timestamp("2026-01-03"),)
    ]
    assert len(find_missing_dates(date(2020, 1, 1), date(2024, 1, 1))) == 1460
    assert find_missing_dates() == []


@pytest.mark.parametrize("is_counted", [False, True])
def test_report_counts_failures_for_every_rule(spark, numbers, grouped, is_counted):
    overlapping_ranges = [(date(2026, 1, day), date(2026, 1, 9)) for day in (1, 4)]
    ranges_df = make_df(spark, "d date, e date", overlapping_ranges)
    tables = {"t": grouped, "other": numbers(1, 1, 8)}
    if is_counted:
        tables = {name: count_row_occurrences(df) for name, df in tables.items()}
    tables |= {"plain": grouped, "spans": ranges_df}
    reference_options = {"to": "other", "field": "v"}
    expected = [
        (Check("t", "not_null", "v"), 2),
        (Check("t", "expression_is_true", options={"expression": "v < 3"}), 1),
        (Check("t", "accepted_range", "v", {"min_value": 2}), 3),
        (Check("t", "not_empty_string", "g"), 0),
        (Check("t", "accepted_values", "v", {"values": [2]}), 2),
        (Check("t", "not_accepted_values", "v", {"values": [1]}), 1),
        (Check("t", "unique", "g"), 2),
        (Check("t", "unique_combination", options={"columns": ["g", "v"]}), 1),
        (Check("t", "at_least_one", "v", {"group_by": ["g"]}), 1),
        (Check("t", "not_constant", "v", where="g = 'a'"), 1),
        (Check("t", "not_null_proportion", "v", {"at_least": 0.5}), 0),
        (
            Check(
                "spans", "recency", "d", {"datepart": "day", "interval": 1, "now": NOW}
            ),
            1,
        ),
        (Check("t", "relationships", "v", reference_options), 2),
        (
            Check(
                "t",
                "relationships_where",
                "v",
                reference_options | {"to_condition": "v > 1"},
            ),
            5,
        ),
        (Check("t", "cardinality_equality", "v", reference_options), 6),
        (Check("t", "equal_rowcount", options={"to": "other"}), 4),
        (Check("other", "fewer_rows_than", options={"to": "t"}), 0),
        (Check("t", "equality", options={"to": "other", "compare_columns": ["v"]}), 6),
        (Check("plain", "sequential_values", "v"), 2),
        (
            Check(
                "spans",
                "mutually_exclusive_ranges",
                options={"lower": "d", "upper": "e"},
            ),
            1,
        ),
        (Check("spans", "missing_dates", "d"), 2),
    ]
    assert {check.rule for check, _ in expected} == set(RULES)
    report_df = quality_report(spark, tables, [check for check, _ in expected])
    assert collect_sorted_tuples(
        report_df, "check_name", "failures", "status"
    ) == sorted(
        (check.rule, failures, "fail" if failures else "pass")
        for check, failures in expected
    )


def test_weighted_rows_give_same_results_as_unaggregated_rows(grouped):
    checks = [
        lambda df: groups.unique(df, "v"),
        lambda df: groups.not_null_proportion(df, "v", 1.0, group_by=["g"]),
        lambda df: rows.accepted_values(df, "v", [2]),
        lambda df: comparisons.equal_rowcount(df, grouped, ["g"]),
        lambda df: comparisons.equality(df, grouped),
    ]
    for check in checks:
        assert collect_sorted_tuples(
            check(count_row_occurrences(grouped))
        ) == collect_sorted_tuples(check(grouped))
    with pytest.raises(ValueError, match="ordinary rows"):
        sequences.mutually_exclusive_ranges(count_row_occurrences(grouped), "v", "v")


def test_thresholds_must_be_exceeded(spark, numbers):
    checks = [
        Check("t", "not_null", "v", warn_above=warn, error_above=error, name=status)
        for warn, error, status in [(2, 3, "pass"), (1, 2, "warn"), (0, 1, "error")]
    ]
    report_df = quality_report(spark, {"t": numbers(None, None)}, checks)
    assert all(
        name == status
        for name, status in collect_sorted_tuples(report_df, "check_name", "status")
    )


def test_missing_table_or_column_does_not_block_other_checks(spark, numbers):
    checks = [
        Check("t", "not_null", "gone"),
        Check("t", "not_null", "v"),
        Check("u", "unique", "v"),
    ]
    assert collect_sorted_tuples(
        quality_report(spark, {"t": numbers(None)}, checks)
    ) == [
        ("t", "not_null", "gone", None, "broken"),
        ("t", "not_null", "v", 1, "fail"),
        ("u", "unique", "v", None, "broken"),
    ]


def test_runtime_error_does_not_block_other_checks(spark, numbers):
    checks = [
        Check("t", "expression_is_true", options={"expression": "1 / v < 1"}),
        Check("t", "not_null", "v"),
        Check("t", "unique", "v", where="1 / v > 0"),
        Check("u", "unique", "v"),
    ]
    assert collect_sorted_tuples(
        quality_report(spark, {"t": numbers(0, None), "u": numbers(1)}, checks)
    ) == [
        ("t", "expression_is_true", None, None, "broken"),
        ("t", "not_null", "v", 1, "fail"),
        ("t", "unique", "v", None, "broken"),
        ("u", "unique", "v", 0, "pass"),
    ]


def test_parses_and_validates_checks_from_toml():
    toml_text = """
        [[check]]
        table = "t"
        rule = "accepted_range"
        column = "v"
        max_value = 5
        where = "v > 0"
        warn_above = 2
    """
    assert checks_from_toml(toml_text) == [
        Check("t", "accepted_range", "v", {"max_value": 5}, where="v > 0", warn_above=2)
    ]
    with pytest.raises(ValueError, match="unknown rule"):
        checks_from_toml(toml_text.replace("accepted_range", "plausible"))
    with pytest.raises(ValueError, match="maximum"):
        checks_from_toml(toml_text.replace("max_value", "maximum"))
    with pytest.raises(ValueError, match="column"):
        checks_from_toml(toml_text.replace('column = "v"', ""))


def test_violations_list_a_row_once_per_failed_check(numbers, grouped):
    tables = {"t": numbers(1, 9, None), "parents": grouped}
    checks = [
        Check("t", "not_null", "v"),
        Check("t", "accepted_values", "v", {"values": [1]}),
        Check("t", "relationships", "v", {"to": "parents", "field": "v"}),
    ]
    assert collect_sorted_tuples(
        list_violations(tables, checks, ["v"]), "v", "check_name"
    ) == [
        (9, "accepted_values"),
        (9, "relationships"),
        (None, "not_null"),
    ]
    with pytest.raises(ValueError, match="single rows"):
        list_violations(tables, [Check("t", "unique", "v")], ["v"])
