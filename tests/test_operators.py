"""Tests that compare operators with brute-force reference implementations on random data."""

import math
import random
from datetime import date, datetime, timedelta
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from tests.support import rows
from tillhouse.operators import quality
from tillhouse.operators.asof import asof_join
from tillhouse.operators.hierarchy import build_ancestor_chains
from tillhouse.operators.layout import build_hot_key_filter
from tillhouse.operators.merge import diff_rows
from tillhouse.operators.numbering import assign_surrogate_keys, rank_rows
from tillhouse.operators.quantiles import exact_quantile
from tillhouse.operators.versions import get_latest_per_key, build_validity_periods
from tillhouse.session import create_small_dataframe

START = datetime(2025, 1, 1)


@pytest.fixture
def pick():
    return random.Random(1).choice


@pytest.mark.parametrize("max_broadcast_rows", [0, 1000])
def test_asof_join_matches_latest_point_as_of_end_of_day(
    spark, pick, max_broadcast_rows
):
    times = [None, *(START + timedelta(hours=hours) for hours in range(0, 400, 17))]
    series = [(pick(["a", "b", None]), pick(times), pick(range(9))) for _ in range(40)]
    days = [None, date.min, date.max, *(date(2025, 1, day) for day in range(1, 20))]
    left_rows = [(key, day) for key in ("a", "b", "c", None) for day in days]

    def get_latest_point(key, day):
        key_points = [
            (time, value) for row_key, time, value in series if key and row_key == key
        ]
        candidates = [
            (time, value)
            for time, value in key_points
            if day and time and time.date() <= day
        ]
        return max(candidates, default=(None, None))

    joined_df = asof_join(
        create_small_dataframe(spark, left_rows, "key string, day date"),
        create_small_dataframe(
            spark, series, "key string, time timestamp_ntz, value int"
        ),
        "key",
        F.col("day"),
        "time",
        max_broadcast_rows,
    )
    assert sorted(rows(joined_df), key=str) == sorted(
        ((*row, *get_latest_point(*row)) for row in left_rows), key=str
    )


@pytest.mark.parametrize("partitions", [1, 7])
def test_latest_per_key_is_independent_of_partitioning(spark, partitions):
    versions = [
        ("a", 1, "x"),
        ("a", 2, None),
        ("a", 2, "😀"),
        ("a", 2, "～"),
        ("a", None, "a"),
    ]
    versions += [("b", None, "z"), ("b", None, "y")]
    df = create_small_dataframe(spark, versions, "id string, version int, text string")
    latest_df = get_latest_per_key(df.repartition(partitions), ["id"], "version")
    assert rows(latest_df) == [("a", 2, "～"), ("b", None, "y")]


@pytest.mark.parametrize("max_per_task", [50, 100_000])
def test_validity_periods_are_unaffected_by_key_skew(spark, pick, max_per_task):
    times = [START + timedelta(seconds=seconds) for seconds in range(0, 900, 7)]
    versions = [
        (pick(["hot"] * 9 + ["cold"]), pick(times), pick(range(3))) for _ in range(300)
    ]
    expected = []
    for key in ("cold", "hot"):
        starts = sorted({time for row_key, time, _ in versions if row_key == key})
        for version_number, (start, end) in enumerate(
            zip(starts, [*starts[1:], None]), 1
        ):
            expected.append(
                (
                    *min(v for v in versions if v[:2] == (key, start)),
                    version_number,
                    end,
                )
            )
    df = create_small_dataframe(
        spark, versions, "id string, since timestamp_ntz, value int"
    )
    assert rows(build_validity_periods(df, "id", "since", max_per_task)) == expected


def test_detects_hot_keys_without_counting_every_key(spark):
    keys_df = spark.range(30_000).selectExpr("if(id % 3 = 0, -1, id) AS key")
    candidates_df = keys_df.where(
        build_hot_key_filter(keys_df, "key", max_rows=1000)
    ).distinct()
    assert (-1,) in rows(candidates_df) and candidates_df.count() < 30
    assert build_hot_key_filter(keys_df.where("key > 0"), "key", max_rows=1000) is None


@pytest.mark.parametrize(
    "fraction", [Decimal(text) for text in ("0", "0.5", "0.95", "1")]
)
@pytest.mark.parametrize("max_sorted", [1, 10_000])
def test_quantiles_are_exact(spark, staging, pick, fraction, max_sorted):
    groups = {
        "spread": [Decimal(pick(range(-(10**9), 10**9))) / 10**4 for _ in range(3000)],
        "narrow": [10**13 + Decimal(pick(range(500))) / 10**4 for _ in range(400)],
        "lopsided": [10**13 + Decimal(n) / 10**4 for n in (*range(99), 10**12)],
        "far apart": [Decimal(-1), Decimal("99999999999999.9999")],
        "same": [Decimal(0)] * 50,
        None: [Decimal(7)],
    }

    def compute_quantile(values):
        sorted_values = sorted(values)
        position = fraction * (len(values) - 1)
        low = sorted_values[math.floor(position)]
        high = sorted_values[math.ceil(position)]
        return len(values), low + (high - low) * (position % 1)

    data = [
        (name, value) for name, values in groups.items() for value in [*values, None]
    ]
    df = create_small_dataframe(spark, data, "name string, amount decimal(18,4)")
    actual = exact_quantile(
        df, ["name"], "amount", fraction, staging, max_sorted
    ).collect()
    assert {row[0]: row[1:] for row in actual} == {
        n: compute_quantile(v) for n, v in groups.items()
    }


def test_assigns_sequential_surrogate_keys_to_new_rows_only(spark, staging):
    df = spark.range(1, 101, numPartitions=7).selectExpr(
        "id", "if(id % 4 = 0, id, NULL) AS old"
    )
    keyed_df, max_key = assign_surrogate_keys(
        df.withColumn("key", F.col("old")), "key", F.isnull("old"), 100, staging
    )
    assert rows(keyed_df.where("old IS NULL"), "key") == [
        (key,) for key in range(101, 176)
    ]
    assert keyed_df.where("old <> key").isEmpty() and max_key == 175


def test_rows_are_ranked_across_partitions(spark, staging):
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        ranked_df, count = rank_rows(
            spark.range(1000), [F.desc("id")], "place", staging
        )
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    assert len(ranked_df.inputFiles()) > 1
    assert (count, rows(ranked_df)) == (1000, [(id, 1000 - id) for id in range(1000)])


def test_ancestor_chains_end_at_root_missing_parent_or_cycle(spark, staging, pick):
    parents = {node: node - 1 or None for node in range(1, 41)}
    parents |= {node: pick([None, 999, *range(100, 130)]) for node in range(100, 130)}
    parents |= {200: 200, 201: 202, 202: 203, 203: 204, 204: 202}

    def traverse_ancestors(node):
        chain = []
        while node in parents and node not in chain:
            chain.append(node)
            node = parents[node]
        return chain, node is None

    nodes_df = create_small_dataframe(
        spark, list(parents.items()), "id int, parent int"
    )
    chains_df = build_ancestor_chains(nodes_df, "id", "parent", staging)
    assert rows(chains_df) == [(node, *traverse_ancestors(node)) for node in parents]


def test_diff_rows_uses_null_safe_equality(spark):
    schema = "id int, b string, a string"
    before_df = create_small_dataframe(
        spark, [(1, None, "x"), (2, None, "x"), (3, None, None)], schema
    )
    after_df = create_small_dataframe(
        spark, [(1, None, "x"), (2, "y", "X"), (4, None, None)], schema
    )
    diff_df = diff_rows(before_df, after_df, ["id"])
    assert rows(diff_df, "id", "differing") == [(2, ["a", "b"]), (3, None), (4, None)]


def test_failed_rules_lists_all_failures_in_rule_order(spark):
    rules = [
        quality.not_null("present", "n"),
        quality.in_range("range", "n", 1, 5),
        quality.matches("format", "[a-z']+", "text"),
        quality.max_length("width", {"text": 4}),
        quality.one_of("domain", "text", ["ok", "it's", "${x}"]),
        quality.Rule("custom", "n < length(text)"),
    ]
    expected_failures = {
        (1, "it's"): "",
        (None, None): "present,domain,custom",
        (6, "ok\n"): "range,format,domain,custom",
        (5, "longer"): "width,domain",
        (1, "${x}"): "format",
    }
    df = create_small_dataframe(spark, list(expected_failures), "n int, text string")
    validated_rows = rows(df.select("*", quality.failed_rules(rules)))
    assert {row[:2]: row[2] for row in validated_rows} == expected_failures
    assert rows(quality.rule_results(df.limit(0), rules[:1])) == [
        ("present", 0, 0, None)
    ]


@pytest.mark.parametrize("keys", [[1, 1], [1, None]])
def test_rejects_duplicate_or_null_primary_key(spark, keys):
    df = create_small_dataframe(spark, [(key,) for key in keys], "id int")
    with pytest.raises(quality.ConstraintViolation, match="things"):
        quality.require_primary_key(df, ["id"], "things")
