"""Test the generic operators against brute-force results and check partition balance under skew."""

import random
from collections import defaultdict

import numpy as np
import pyarrow as pa
import pytest

from chalkmart.operators.checks import (
    ConstraintViolation,
    ForeignKeyRule,
    RowRule,
    UniqueRule,
    enforce,
    run_checks,
)
from chalkmart.operators.clustering import refine_clusters
from chalkmart.operators.components import connected_components, star_edges
from chalkmart.operators.lookup import (
    BROADCAST_LIMIT_SETTING,
    Lookup,
    estimate_memory_bytes,
)
from chalkmart.operators.numbering import number_rows
from chalkmart.operators.order_statistics import histogram, with_quantiles, with_rank
from chalkmart.operators.reshape import distinct_texts, first_per_key
from chalkmart.operators.together import run_concurrently
from chalkmart.sources.folders import checkpoint
from tests.support import collect_rows, settings


def make_df(spark, **columns):
    return spark.createDataFrame(pa.table(columns))


def largest_task_share(df) -> float:
    partition_counts = (
        df.selectExpr("spark_partition_id() AS task").groupBy("task").count()
    )
    sizes = [size for _, size in collect_rows(partition_counts)]
    return max(sizes) / sum(sizes)


@pytest.mark.parametrize("null_matches", [False, True])
@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_lookup_matches_plain_join(spark, large_tables, how, null_matches):
    key_expr = "CASE id % 4 WHEN 0 THEN 7 WHEN 1 THEN NULL WHEN 2 THEN -1 ELSE id % 997 END AS key"
    df = spark.range(40_000).selectExpr(key_expr, "id")
    lookup_df = make_df(
        spark, key=[*range(500), 7, None], label=[str(n) for n in range(502)]
    )
    join_condition = (
        df.key.eqNullSafe(lookup_df.key) if null_matches else df.key == lookup_df.key
    )
    expected = df.join(lookup_df, join_condition, how).drop(lookup_df.key)
    assert collect_rows(
        Lookup(lookup_df, ("key",), null_matches).join(df, how)
    ) == collect_rows(expected)


def test_salted_lookup_balances_skew_from_identical_rows(spark, large_tables):
    # `cell` is not part of the salt. It keeps the hot-key rows from compressing to a negligible size.
    columns = ("IF(id % 3 = 0, 0, id) AS key", "sha2(string(id), 256) AS cell")
    df = spark.range(0, 300_000, 1, 16).selectExpr(*columns)
    lookup_df = spark.range(300_000).selectExpr("id AS key", "-id AS label")
    assert largest_task_share(checkpoint(df.join(lookup_df, "key"))) > 0.33
    scaled_down_conf = {
        "spark.sql.shuffle.partitions": "16",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1m",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1m",
    }
    with settings(spark, scaled_down_conf):
        joined = Lookup(lookup_df, ("key",)).join(df, spread_by=("key",))
        assert largest_task_share(checkpoint(joined)) < 0.2


def test_salted_lookup_balances_hot_key_from_single_input_partition(
    spark, large_tables
):
    df = spark.range(0, 300_000, 1, 3).selectExpr("IF(id < 100000, 0, id) AS key", "id")
    lookup_df = spark.range(300_000).selectExpr("id AS key", "-id AS label")
    assert largest_task_share(Lookup(lookup_df, ("key",)).join(df)) < 0.2


def test_lookup_skips_salting_for_keys_well_below_partition_size(
    spark, large_tables, capsys
):
    df = spark.range(500_000).selectExpr("id % 100 AS key", "id")
    Lookup(spark.range(100).selectExpr("id AS key"), ("key",)).join(df).explain()
    assert "_salt" not in capsys.readouterr().out


def test_memory_estimate_includes_nested_values(spark):
    nested_expr = "array_repeat(struct(repeat('x', 100) AS text), 50) AS texts"
    assert (
        50_000
        < estimate_memory_bytes(spark.range(10).selectExpr(nested_expr))
        < 100_000
    )


def test_lookup_rejects_mismatched_join_key_types(spark):
    with pytest.raises(TypeError, match="type of id"):
        Lookup(spark.range(3), ("id",)).join(spark.range(3).selectExpr("int(id) AS id"))


def test_broadcast_decision_uses_memory_size_not_file_size(spark, tmp_path, capsys):
    path = str(tmp_path / "repetitive")
    spark.range(0, 2000, 1, 1).selectExpr(
        "id", "repeat('x', 1000) AS name"
    ).write.parquet(path)
    df = spark.read.parquet(path)
    with settings(spark, {BROADCAST_LIMIT_SETTING: str(2**20)}):
        for lookup_df, is_small in ((df, False), (df.drop("name"), True)):
            lookup = Lookup(lookup_df, ("id",))
            lookup.join(spark.range(10**7)).explain()
            assert (
                lookup.is_small == ("Broadcast" in capsys.readouterr().out) == is_small
            )


def test_number_rows_is_sequential_across_partitions(spark, large_tables):
    codes = [f"{number:x}" for number in random.Random(0).sample(range(10**6), 5000)]
    numbered = number_rows(make_df(spark, code=codes), ("code",), "key", after=2**31)
    assert collect_rows(numbered) == list(enumerate(sorted(codes), start=2**31 + 1))
    assert largest_task_share(numbered) < 0.25


def test_number_rows_handles_empty_input(spark):
    assert collect_rows(number_rows(spark.range(0), ("id",), "key")) == []


def test_deduplication_keeps_whole_rows(spark):
    df = make_df(
        spark,
        key=[1, 1, 1, 1, None],
        a=["b", None, "b", "b", "z"],
        b=[1, 9, 2, 2, None],
    )
    assert collect_rows(distinct_texts(df)) == collect_rows(df.distinct())
    assert collect_rows(first_per_key(df, ("key",), ("a", "b"))) == [
        (None, "z", None),
        (1, None, 9),
    ]
    assert collect_rows(first_per_key(df, ("key",), ("a DESC", "b DESC")))[1] == (
        1,
        "b",
        2,
    )


@pytest.fixture
def scores():
    rng = random.Random(1)
    return [
        (rng.choice(["a", "a", "b", None]), rng.randrange(-5, 25)) for _ in range(200)
    ]


def test_rank_is_one_plus_count_of_greater_values(spark, scores):
    df = spark.createDataFrame(scores, "team string, score int")
    ranked = collect_rows(with_rank(df, ("team",), "score", "rank"))
    assert len(ranked) == len(scores)
    for team, score, rank in ranked:
        assert rank == 1 + sum(
            other_team == team and value > score for other_team, value in scores
        )


def test_quantiles_are_exact(spark, scores):
    counts = histogram(
        spark.createDataFrame(scores, "team string, score int"), ("team",), "score"
    )
    quantiles = with_quantiles(counts, ("team",), "score", low=10, median=50)
    for team, low, median in collect_rows(quantiles, "team", "low", "median"):
        values = [value for other_team, value in scores if other_team == team]
        assert [low, median] == np.quantile(
            values, [0.1, 0.5], method="inverted_cdf"
        ).tolist()


@pytest.fixture
def broken_tables(spark):
    return {
        "parent": make_df(
            spark, key=[1, 2, 3], code=["a", "a", "a"], name=["x", None, "y"]
        ),
        "child": make_df(
            spark, key=[1, 9, 9, None], code=["a", "b", "a", "a"], n=[-1, None, 0, 5]
        ),
    }


def test_run_checks_counts_failures_for_each_rule_type(broken_tables):
    rules = [
        RowRule("negative", "child", "n < 0"),
        RowRule("huge", "child", "n > 99"),
        UniqueRule("keys", "parent", ("key",)),
        UniqueRule("repeated", "parent", ("code",)),
        UniqueRule("with null", "parent", ("key", "name")),
        ForeignKeyRule("orphan keys", "child", "key", "parent"),
        ForeignKeyRule("orphan codes", "child", "code", "parent"),
    ]
    assert collect_rows(run_checks(broken_tables.get, rules)) == [
        ("huge", 0, "PASS"),
        ("keys", 0, "PASS"),
        ("negative", 1, "FAIL"),
        ("orphan codes", 1, "FAIL"),
        ("orphan keys", 3, "FAIL"),
        ("repeated", 1, "FAIL"),
        ("with null", 1, "FAIL"),
    ]


def test_enforce_reports_violated_rule(broken_tables):
    enforce(broken_tables.get, [UniqueRule("keys", "parent", ("key",))])
    with pytest.raises(ConstraintViolation, match="orphans: 3"):
        enforce(
            broken_tables.get, [ForeignKeyRule("orphans", "child", "key", "parent")]
        )


def collect_groups(labelled: list[tuple]) -> set[frozenset]:
    members = defaultdict(set)
    for node, label in labelled:
        members[label].add(node)
    return set(map(frozenset, members.values()))


def test_connected_components_resolves_long_chains_and_stars_across_batches(
    spark, large_tables
):
    nodes = random.Random(2).sample(range(10**6), 900)
    chain = nodes[:400]
    star = nodes[400:800]
    remaining = nodes[800:]
    pairs = list(zip(remaining[::2], remaining[1::2]))
    edges = [
        *zip(chain, chain[1:]),
        *((node, star[0]) for node in star),
        *pairs,
        (-1, -1),
    ]
    a, b = zip(*edges)
    with settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "40"}):
        labelled = collect_rows(connected_components(make_df(spark, a=a, b=b)))
    assert len(labelled) == 901
    assert collect_groups(labelled) == set(map(frozenset, [chain, star, *pairs, [-1]]))


def test_star_edges_emits_one_edge_per_non_root_member(spark):
    members = spark.range(1000).selectExpr("IF(id < 900, -1, id) AS key", "id AS node")
    assert collect_rows(star_edges(members, "key", "node")) == [
        (0, node) for node in range(1, 900)
    ]


def test_k_means_leaves_no_empty_clusters_when_most_points_are_identical(spark):
    x = [0.0] * 96 + [1.0, 2.0, 3.0, 4.0]
    points = make_df(
        spark, x=x, cluster=pa.array([index // 20 for index in range(100)], pa.int32())
    )
    clustered = collect_rows(refine_clusters(points, ("x",), "cluster", 5))
    assert collect_groups(clustered) == {frozenset([value]) for value in x}


def test_k_means_terminates_with_fewer_distinct_points_than_clusters(spark):
    points = make_df(
        spark, x=[1.0, 1.0, 1.0, 1.0, 5.0], cluster=pa.array(range(5), pa.int32())
    )
    clustered = collect_rows(refine_clusters(points, ("x",), "cluster", 5))
    assert len(set(clustered)) == 2


def test_run_concurrently_preserves_order_and_propagates_errors(spark):
    assert run_concurrently(spark, [spark.range(3).count, spark.range(5).count]) == [
        3,
        5,
    ]
    with pytest.raises(ZeroDivisionError):
        run_concurrently(spark, [spark.range(3).count, lambda: 1 // 0])
