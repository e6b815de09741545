"""Tests for the generic DataFrame transformations."""

import random
from datetime import date

import pytest
from pyspark.sql import functions as F

from lakemarts.operators import columns, joins, reshape, series, unions
from lakemarts.operators.dedupe import deduplicate
from lakemarts.operators.ordering import with_lag_or_lead, with_row_number
from lakemarts.operators.quantiles import weighted_quantiles
from tests.support import parse_timestamp, make_df, collect_sorted_tuples, values


@pytest.fixture
def scattered(spark):
    """Return skewed rows and their DataFrame, with nulls and many ties across several ranges."""
    rng = random.Random(3)
    rows = [
        (rng.choice(["big"] * 5 + ["small", None]), rng.choice([None, 5, 5, *range(9)]))
        for _ in range(400)
    ]
    return rows, make_df(spark, "g string, v int", rows)


def test_row_numbers_follow_sort_order_without_gaps(scattered):
    rows, df = scattered
    numbered_rows = collect_sorted_tuples(
        with_row_number(df, [F.asc_nulls_last("v")], "n"), "n", "v"
    )
    sorted_values = sorted((v for _, v in rows), key=lambda v: (v is None, v))
    assert numbered_rows == list(enumerate(sorted_values, start=1))


def test_row_number_handles_empty_input(spark):
    assert (
        collect_sorted_tuples(with_row_number(make_df(spark, "v int", []), ["v"], "n"))
        == []
    )


@pytest.mark.parametrize("following", [False, True])
@pytest.mark.parametrize("rows_per_block", [1, 7, 10_000])
def test_lag_and_lead_match_builtin_window_functions(
    scattered, following, rows_per_block
):
    _, df = scattered
    actual_df = with_lag_or_lead(
        df,
        "v",
        ["v"],
        "w",
        group_by=["g"],
        following=following,
        rows_per_block=rows_per_block,
    )
    window_sql = f"{'lead' if following else 'lag'}(v) OVER (PARTITION BY g ORDER BY v)"
    assert collect_sorted_tuples(actual_df) == collect_sorted_tuples(
        df.withColumn("w", F.expr(window_sql))
    )


def test_deduplicate_keeps_one_whole_row_even_for_null_keys(spark):
    rows = [
        (1, 1, "old"),
        (1, 2, None),
        (None, 1, "a"),
        (None, 1, "a"),
        (2, None, "only"),
    ]
    df = make_df(spark, "k int, version int, note string", rows)
    deduplicated_df = deduplicate(df, ["k"], [F.desc("version")])
    assert collect_sorted_tuples(deduplicated_df) == [
        (1, 2, None),
        (2, None, "only"),
        (None, 1, "a"),
    ]
    assert collect_sorted_tuples(
        deduplicate(deduplicated_df, ["k"], [F.desc("version")])
    ) == collect_sorted_tuples(deduplicated_df)


def test_anti_join_is_null_safe(spark):
    df = make_df(spark, "k int, v string", [(1, "a"), (1, "b"), (2, "c"), (None, "d")])
    keys_df = make_df(spark, "k int", [(1,), (1,), (None,)])
    assert collect_sorted_tuples(joins.anti_join_null_safe(df, keys_df, ["k"])) == [
        (2, "c")
    ]


@pytest.mark.parametrize("size", [1, 3, 20_000])
def test_weighted_quantiles_treat_weights_as_frequencies(spark, size):
    rng = random.Random(size)
    weights = rng.choices([1, 2, 7, 5000], weights=[100, 30, 10, 1], k=size)
    rows = [(None, rng.gauss(weight % 5, 1), weight) for weight in weights]
    df = make_df(spark, "g string, v double, w bigint", [*rows, (None, None, 9)])
    probabilities = {
        "least": 0.0,
        "low": 0.1,
        "middle": 0.5,
        "high": 0.99,
        "greatest": 1.0,
    }
    ((_, total_weight, *quantiles),) = collect_sorted_tuples(
        weighted_quantiles(df, ["g"], "v", "w", probabilities)
    )
    assert total_weight == sum(weights)
    for probability, quantile in zip(probabilities.values(), quantiles, strict=True):
        assert quantile in [v for _, v, _ in rows]
        assert (
            sum(w for _, v, w in rows if v < quantile)
            <= (probability + 0.003) * total_weight
        )
        assert (
            sum(w for _, v, w in rows if v <= quantile)
            >= (probability - 0.003) * total_weight
        )


def test_select_star_ignores_case_and_keeps_order(spark):
    df = make_df(spark, "`a.b` int, Tip int, c int", [(1, 2, 3)])
    selected_df = columns.select_star(
        df, exclude=["TIP", "absent"], prefix="x_", suffix="_y"
    )
    assert (selected_df.columns, collect_sorted_tuples(selected_df)) == (
        ["x_a.b_y", "x_c_y"],
        [(1, 3)],
    )


def test_nullcheck_converts_only_empty_strings_to_null(spark):
    df = make_df(spark, "`a b` string, n int", [("", 0), (" ", 1), (None, 2)])
    assert collect_sorted_tuples(columns.nullcheck_table(df), "n", "a b") == [
        (0, None),
        (1, " "),
        (2, None),
    ]


def test_column_values(spark):
    df = make_df(
        spark, "v string, n int", [("b", 1), ("b", 2), ("c", 9), ("a", 3), (None, 4)]
    )

    def rank_values(**options):
        values_df = columns.column_values(df, "v", **options)
        return collect_sorted_tuples(values_df, "position", "value", "row_count")

    assert rank_values() == [(1, "b", 2), (2, "a", 1), (3, "c", 1), (4, None, 1)]
    assert rank_values(where="n > 1", max_records=2) == [(1, "a", 1), (2, "b", 1)]
    assert rank_values(order_by=F.max("n"), descending=False)[2:] == [
        (3, None, 1),
        (4, "c", 1),
    ]
    nullable_sort_key = F.max(F.nullif("n", F.lit(3)))
    assert rank_values(order_by=nullable_sort_key, descending=False)[-1] == (4, "a", 1)


@pytest.fixture
def sales(spark):
    rows = [
        ("N", "tea", 2),
        ("N", "tea", 2),
        ("N", "Joe's-2", 5),
        ("S", "tea", 7),
        (None, None, 1),
    ]
    return make_df(spark, "shop string, item string, price int", rows)


def test_pivot_counts_and_fills_with_zero(sales):
    counts_df = reshape.pivot(sales, ["shop"], "item", ["tea", "Joe's-2", "absent"])
    assert counts_df.columns == ["shop", "tea", "Joe's-2", "absent"]
    assert collect_sorted_tuples(counts_df) == [
        ("N", 2, 1, 0),
        ("S", 1, 0, 0),
        (None, 0, 0, 0),
    ]


def test_pivot_options(sales):
    price_options = {"then_value": F.col("price"), "else_value": None}
    distinct_count_df = reshape.pivot(
        sales, [], "item", ["tea"], agg="count", distinct=True, **price_options
    )
    assert collect_sorted_tuples(distinct_count_df) == [(2,)]
    max_price_df = reshape.pivot(
        sales, [], "item", ["j%"], agg="max", cmp="ilike", **price_options
    )
    assert collect_sorted_tuples(max_price_df) == [(5,)]
    slugified_df = reshape.pivot(
        sales, [], "price", [2, 5], cmp=">", suffix=" Or-More!", slug=True
    )
    assert (slugified_df.columns, collect_sorted_tuples(slugified_df)) == (
        ["_2_or_more", "_5_or_more"],
        [(2, 1)],
    )


@pytest.mark.parametrize(
    "options", [{"cmp": "~"}, {"agg": "sum(1), max"}, {"slug": True}]
)
def test_pivot_rejects_invalid_options(sales, options):
    with pytest.raises(ValueError):
        reshape.pivot(sales, ["shop"], "item", ["tea", "Tea"], **options)


def test_unpivot_keeps_nulls_and_ignores_case(spark):
    df = make_df(
        spark, "Id int, day date, open boolean, note string", [(1, None, True, None)]
    )
    unpivoted_df = reshape.unpivot(
        df, exclude=["ID"], remove=["DAY"], field_name="f", value_name="v"
    )
    assert unpivoted_df.columns[1:] == ["f", "v"]
    assert collect_sorted_tuples(unpivoted_df) == [
        (1, "note", None),
        (1, "open", "true"),
    ]
    with pytest.raises(ValueError, match="no columns"):
        reshape.unpivot(df, exclude=df.columns)


@pytest.fixture
def layouts(spark):
    return {
        "log_new": make_df(spark, "id int, code string", [(1, "x")]),
        "LOG_old": make_df(spark, "CODE int, id bigint, extra double", [(7, 2, 0.5)]),
        "other": make_df(spark, "id int", [(3,)]),
    }


def test_union_fills_missing_columns_and_casts_to_first_seen_type(layouts):
    union_df = unions.union_relations(layouts)
    assert union_df.schema.simpleString() == (
        "struct<source_relation:string,id:int,code:string,extra:double>"
    )
    assert collect_sorted_tuples(union_df) == [
        ("LOG_old", 2, "7", 0.5),
        ("log_new", 1, "x", None),
        ("other", 3, None, None),
    ]


def test_union_options(layouts):
    filtered_df = unions.union_relations(
        layouts,
        include=["ID"],
        column_override={"Id": "string"},
        source_column_name=None,
        where="id > 1",
    )
    assert collect_sorted_tuples(filtered_df) == [("2",), ("3",)]
    assert unions.union_relations(layouts, exclude=["Code"]).columns[1:] == [
        "id",
        "extra",
    ]
    with pytest.raises(ValueError, match="not both"):
        unions.union_relations(layouts, include=["id"], exclude=["code"])
    with pytest.raises(ValueError, match="no columns"):
        unions.union_relations(layouts, include=["absent"])


@pytest.mark.parametrize(
    ("pattern", "exclude", "ids"),
    [("log%", "", [1, 2]), ("%O%", "%_NEW", [2, 3]), ("o_her", "", [3])],
)
def test_union_by_pattern(layouts, pattern, exclude, ids):
    assert (
        sorted(values(unions.union_by_pattern(layouts, pattern, exclude), "id")) == ids
    )


def test_union_of_catalog_tables(spark, layouts):
    spark.sql("CREATE DATABASE IF NOT EXISTS pattern_test")
    for name, df in layouts.items():
        df.write.saveAsTable(f"pattern_test.{name}")
    union_df = unions.union_catalog_tables(
        spark, "PATTERN%", "%o%", "%new", include=["id"]
    )
    assert collect_sorted_tuples(union_df) == [
        ("pattern_test.log_old", 2),
        ("pattern_test.other", 3),
    ]


def test_row_counts_include_empty_tables(spark):
    tables = {"three": spark.range(3), "none": spark.range(0)}
    assert collect_sorted_tuples(unions.row_counts(spark, tables, "name")) == [
        ("none", 0),
        ("three", 3),
    ]
    assert collect_sorted_tuples(unions.row_counts(spark, {}, "name")) == []


def test_generate_series(spark):
    assert values(series.generate_series(spark, 3), "generated_number") == [1, 2, 3]
    assert values(series.generate_series(spark, 1), "generated_number") == [1]
    with pytest.raises(ValueError, match="at least 1"):
        series.generate_series(spark, 0)


@pytest.mark.parametrize(
    ("datepart", "start", "end", "expected"),
    [
        (
            "day",
            date(2024, 2, 28),
            date(2024, 3, 1),
            [date(2024, 2, 28), date(2024, 2, 29)],
        ),
        (
            "month",
            date(2026, 1, 31),
            date(2026, 3, 1),
            [date(2026, 1, 31), date(2026, 2, 28)],
        ),
        ("week", date(2026, 1, 4), date(2026, 1, 5), [date(2026, 1, 4)]),
        (
            "hour",
            parse_timestamp("2026-03-08 02:00"),
            parse_timestamp("2026-03-08 03:00"),
            [parse_timestamp("2026-03-08 02:00")],
        ),
        ("day", date(2026, 1, 2), date(2026, 1, 1), []),
    ],
)
def test_date_spine_end_is_exclusive(spark, datepart, start, end, expected):
    column = f"date_{datepart}"
    assert values(series.date_spine(spark, datepart, start, end), column) == expected
    expanded_df = series.with_date_spine(spark.range(2), datepart, start, end)
    assert collect_sorted_tuples(expanded_df, column, "id") == [
        (period, row_id) for period in expected for row_id in (0, 1)
    ]


def test_date_spine_rejects_unknown_datepart(spark):
    with pytest.raises(ValueError, match="datepart"):
        series.date_spine(spark, "fortnight", date(2026, 1, 1), date(2026, 2, 1))
