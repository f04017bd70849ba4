import random
import re
import statistics
from collections import Counter
from itertools import groupby

import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from creditloom.operators import constraints, merge, ordered, sizing, skew
from creditloom.operators.components import connected_components
from creditloom.sources.constants import create_literal_df
from tests.compare import assert_same_rows, to_rows
from tests.session import settings


@pytest.fixture
def table(spark):
    return lambda schema, rows: create_literal_df(spark, rows, schema).repartition(3)


def make_skewed_rows(num_rows: int = 6_000) -> list[tuple]:
    """Generate ``(k, id, v)`` rows where key 0 and the null key each account for about a third of the data."""
    rng = random.Random(3)
    return [
        (
            rng.choice([0, None, rng.randrange(500)]),
            i,
            rng.choice([None, *range(-5, 40)]),
        )
        for i in range(num_rows)
    ]


def largest_partition_share(df: DataFrame) -> float:
    """Return the fraction of rows in the largest output partition."""
    with settings(
        df.sparkSession, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        partition_sizes = Counter(
            row[0] for row in to_rows(df.select(F.spark_partition_id(), "*"))
        )
    return max(partition_sizes.values()) / partition_sizes.total()


def group_rows_by_key(rows: list[tuple]) -> list[list[tuple]]:
    sorted_rows = sorted(rows, key=lambda row: (row[0] is None, row[0] or 0, row[1]))
    return [list(group) for _, group in groupby(sorted_rows, key=lambda row: row[0])]


@pytest.mark.usefixtures("without_auto_broadcast")
@pytest.mark.parametrize("how", ["left", "inner", "left_anti"])
def test_salted_join_matches_regular_join(table, how):
    child_df = table("k int, id int, v int", make_skewed_rows())
    parent_df = table(
        "k int, name string", [(key, f"parent {key}") for key in range(0, 500, 2)]
    )
    joined_df = skew.join_parents(child_df, [parent_df], ["k"], spread_by="id", how=how)
    assert_same_rows(joined_df, to_rows(child_df.join(parent_df, "k", how)))


@pytest.mark.usefixtures("without_auto_broadcast")
def test_salted_join_distributes_hot_keys_across_partitions(table):
    child_df = table("k int, id int, v int", make_skewed_rows())
    joined_df = skew.join_parents(
        child_df, [table("k int", [(0,), (1,)])], ["k"], spread_by="id"
    )
    assert largest_partition_share(joined_df) < 0.25


def test_uniform_distribution_has_no_hot_keys(spark):
    assert not skew.HotKeys.find(
        spark.range(50_000).select((F.col("id") % 5_000).alias("k")), ["k"]
    )


def test_hot_keys_are_split_into_small_slices(table):
    df = table("k int, id int, v int", make_skewed_rows())
    slice_counts_df = (
        skew.HotKeys.find(df, ["k"], ["id"])
        .with_slice(df, "slice")
        .groupBy("k", "slice")
        .count()
    )
    assert slice_counts_df.agg(F.max("count")).first()[0] < 300


def test_only_small_tables_are_broadcast_or_coalesced(spark):
    small_df = spark.range(10)
    large_df = spark.range(10**9)
    assert sizing.broadcast_if_small(small_df) is not small_df
    assert sizing.broadcast_if_small(large_df) is large_df
    assert sizing.coalesce_if_small(large_df) is large_df


@pytest.mark.usefixtures("without_auto_broadcast")
def test_only_mid_sized_tables_are_repartitioned_and_join_reuses_shuffle(spark, capsys):
    small_df = spark.range(10)
    medium_df = spark.range(10**6)
    large_df = spark.range(10**12)
    assert all(
        sizing.repartition_if_mid_sized(df, "id") is df for df in (small_df, large_df)
    )
    sizing.repartition_if_mid_sized(medium_df, "id").join(large_df, "id").explain()
    shuffle_origins = re.findall(r"Exchange .*?\), (\w+)", capsys.readouterr().out)
    assert shuffle_origins == ["REPARTITION_BY_COL", "ENSURE_REQUIREMENTS"]


def test_prefilter_with_large_probe_keeps_all_matches_with_few_false_positives(spark):
    probe_df = spark.range(-9_000_000, 9_000_000, 6)
    assert not sizing.is_small(probe_df)
    filtered_df = sizing.prefilter_by_keys(spark.range(-30_000, 30_000), probe_df, "id")
    ((matches, false_positives),) = to_rows(
        filtered_df.selectExpr("count_if(id % 6 = 0)", "count_if(id % 6 != 0)")
    )
    assert matches == 10_000 and false_positives < 0.05 * 50_000


@pytest.mark.parametrize("how", ["left", "left_anti"])
@pytest.mark.parametrize("bitmap_words", [1, 8, 2**21])
def test_sparse_join_matches_regular_join(
    spark, table, monkeypatch, without_auto_broadcast, how, bitmap_words
):
    monkeypatch.setattr(sizing, "SMALL_TABLE_BYTES", 0)
    monkeypatch.setattr(sizing, "_BITMAP_WORDS", bitmap_words)
    df = table(
        "id int, text string",
        [*((n % 900, f"row {n}") for n in range(1000)), (None, "no id"), (0, None)],
    )
    sparse_df = table(
        "id int, note int",
        [*((n, -n) for n in range(0, 2000, 10)), (10, None), (None, 1)],
    )
    joined_df = sizing.join_sparse(df, sparse_df, "id", how)
    assert_same_rows(joined_df, to_rows(df.join(sparse_df, "id", how)))
    assert ("_bits" in joined_df._jdf.queryExecution().sparkPlan().toString()) == (
        bitmap_words > 1
    )


def test_window_values_are_correct_across_hot_key_slices(table):
    rows = make_skewed_rows()
    expected = []
    for group in group_rows_by_key(rows):
        running_sum = 0
        running_max = None
        ids = [None, *(row[1] for row in group), None]
        for index, (_, row_id, value) in enumerate(group):
            expected.append(
                (row_id, running_sum, running_max, ids[index], ids[index + 2])
            )
            if value is not None:
                running_sum = running_sum + value
                running_max = value if running_max is None else max(running_max, value)
    df = table("k int, id int, v int", rows)
    annotated_df = ordered.OrderedGroups(["k"], ["id"], like=df).annotate(
        df,
        total=ordered.sum_before(F.col("v")),
        highest=ordered.max_before(F.col("v")),
        before=ordered.previous_row("id"),
        after=ordered.next_row("id"),
    )
    assert_same_rows(
        annotated_df.selectExpr(
            "id", "total", "highest", "before.id AS b", "after.id AS a"
        ),
        expected,
    )


def test_row_numbers_have_no_gaps(spark):
    numbered_df = ordered.with_row_number(
        spark.range(0, 30_000, 3, numPartitions=5), ["id"], "number"
    )
    assert_same_rows(numbered_df, [(3 * index, index + 1) for index in range(10_000)])


def test_large_ties_share_rank_without_partition_skew(table):
    rows = [
        (row_id, 250 if key is None else key) for key, row_id, _ in make_skewed_rows()
    ]
    sorted_values = sorted(value for _, value in rows)
    ranked_df = ordered.with_rank(
        table("id int, v int", rows), F.col("v"), "id", "rank"
    )
    assert_same_rows(
        ranked_df,
        [(row_id, value, sorted_values.index(value) + 1) for row_id, value in rows],
    )
    assert largest_partition_share(ranked_df) < 0.25


@pytest.mark.parametrize("size", [0, 1, 40, 700])
def test_nulls_rank_first_in_tables_of_any_size(table, size):
    rows = [(row_id, value) for _, row_id, value in make_skewed_rows(size)]
    sorted_values = sorted(
        (value for _, value in rows), key=lambda value: -99 if value is None else value
    )
    ranked_df = ordered.with_rank(
        table("id int, v int", rows), F.col("v"), "id", "rank"
    )
    assert_same_rows(
        ranked_df,
        [(row_id, value, sorted_values.index(value) + 1) for row_id, value in rows],
    )


def test_medians_are_exact_for_odd_and_even_counts(table):
    rows = [(key, row_id, 1 + row_id % 3) for key, row_id, _ in make_skewed_rows()]
    expected = [
        (g[0][0], float(statistics.median(x for _, x, n in g for _ in range(n))))
        for g in group_rows_by_key(rows)
    ]
    value_counts_df = table("k int, x int, n int", rows)
    group_sizes_df = value_counts_df.groupBy("k").agg(F.sum("n").alias("n"))
    assert_same_rows(
        ordered.with_median(group_sizes_df, value_counts_df, ["k"], "x", "n").select(
            "k", "median_x"
        ),
        expected,
    )


def test_first_and_last_per_key_preserve_nulls(table):
    df = table(
        "k int, version int, v string", [(1, 1, "old"), (1, 2, None), (None, 1, "only")]
    )
    assert_same_rows(
        merge.last_per_key(df, ["k"], ["version"]), [(1, 2, None), (None, 1, "only")]
    )
    assert_same_rows(
        merge.first_per_key(df, ["k"], ["version"]), [(1, 1, "old"), (None, 1, "only")]
    )


def test_upsert_overwrites_with_nulls_and_keeps_unmatched_target_rows(table):
    target_df = table(
        "k int, v string", [(1, "same"), (2, "old"), (3, "gone"), (5, None)]
    )
    incoming_df = table(
        "k int, v string", [(1, "same"), (2, None), (4, None), (5, None)]
    )
    assert_same_rows(
        merge.upsert(target_df, incoming_df, "k"),
        [
            (1, "same", "unchanged"),
            (2, None, "updated"),
            (3, "gone", "kept"),
            (4, None, "inserted"),
            (5, None, "unchanged"),
        ],
    )


def test_partial_upsert_preserves_other_columns_and_detects_swapped_nulls(table):
    target_df = table("k int, a int, b int, c int", [(1, None, 7, 3), (2, 1, 2, 3)])
    incoming_df = table("b int, k int, a int", [(None, 1, 7), (2, 2, 1), (5, 9, 5)])
    assert_same_rows(
        merge.upsert(target_df, incoming_df, "k"),
        [
            (1, 7, None, 3, "updated"),
            (2, 1, 2, 3, "unchanged"),
            (9, 5, 5, None, "inserted"),
        ],
    )


def test_filter_new_records_treats_nulls_as_equal(table):
    target_df = table("a string, b string", [("x", None), (None, None)])
    incoming_df = table("a string, b string", [("x", None), (None, None), (None, "x")])
    assert_same_rows(
        merge.filter_new_records(incoming_df, target_df, ["a", "b"]), [(None, "x")]
    )


def test_surrogate_keys_continue_from_max_key_per_scope(table):
    target_df = table("scope string, key int", [("a", 2), ("a", 9), ("c", 1)])
    new_df = table("scope string, code string", [("a", "y"), ("a", "x"), ("b", "x")])
    keyed_df = merge.with_surrogate_keys(new_df, target_df, "key", ["code"], ["scope"])
    assert_same_rows(keyed_df, [("a", "x", 10), ("a", "y", 11), ("b", "x", 1)])


def test_null_check_is_pushed_down_to_scan(table, store, capsys):
    df = store.publish("t", table("a int, b int", [(1, 1), (None, 2), (None, None)]))
    violations_df = constraints.find_null_violations(df, "t", ["a", "b"])
    violations_df.explain("formatted")
    assert "PushedFilters: [Or(IsNull(a),IsNull(b))]" in capsys.readouterr().out
    assert_same_rows(
        violations_df, [("t.a is required", "null", 2), ("t.b is required", "null", 1)]
    )


def test_violations_report_constraint_name(table):
    df = table("id int, parent_id int", [(1, 7), (1, None), (None, 8)])
    parent_keys_df = table(
        "parent string, value bigint", [("parents", 7), ("others", 8)]
    )
    checks = [
        constraints.find_duplicate_keys(df, "t", ["id"]),
        constraints.find_null_violations(df, "t", ["id"]),
        constraints.find_orphan_keys(df, "t", {"parent_id": "parents"}, parent_keys_df),
    ]
    assert_same_rows(
        merge.union_all(checks),
        [
            ("t(id) is unique", '{"id":1}', 2),
            ("t.id is required", "null", 1),
            ("t.parent_id refers to parents", "8", 1),
        ],
    )
    with pytest.raises(constraints.ConstraintViolation, match="refers to parents"):
        constraints.enforce_constraints(checks)


def test_connected_components_of_chains_stars_and_cycles(table):
    chain = list(range(300))
    star = list(range(1_000, 1_200))
    triangle = [-(2**63), 2**63 - 1, -1]
    edges = [
        *zip(chain, chain[1:]),
        *((1_100, leaf) for leaf in star),
        *zip(triangle, triangle[1:] + triangle[:1]),
    ]
    labels = to_rows(connected_components(table("a bigint, b bigint", edges * 2)))
    nodes_by_component = {}
    for node, component in labels:
        nodes_by_component.setdefault(component, []).append(node)
    assert sorted(map(sorted, nodes_by_component.values())) == sorted(
        map(sorted, [chain, star, triangle])
    )
    assert all(component in nodes for component, nodes in nodes_by_component.items())
