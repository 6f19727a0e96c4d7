"""Test distributed operators against pure Python references, with hot keys and many partitions."""

from collections import Counter
from itertools import accumulate, groupby
from random import Random

import pytest
from pyspark.sql.functions import spark_partition_id

from tests.support import physical_plan, rows
from threadtone.operators import ranking
from threadtone.operators.components import connected_components
from threadtone.operators.joins import join_lookup


@pytest.fixture(scope="module")
def facts() -> list[tuple]:
    rng = Random(3)
    groups = ["hot"] * 30 + [f"g{n}" for n in range(30)]
    return [
        (rng.choice(groups), n, rng.choice([None, *range(-5, 40)])) for n in range(1200)
    ]


def frame(spark, facts):
    return spark.createDataFrame(facts, "name string, n int, value int")


@pytest.mark.parametrize("how", ["inner", "left", "left_semi"])
def test_salted_join_matches_unsalted_join(spark, facts, as_if_large, how):
    left = frame(spark, facts + [(None, -n, 0) for n in range(1, 20)])
    lookup = spark.sql(
        "VALUES ('hot', 1), ('g1', 2), ('unused', 3) AS lookup(name, found)"
    )
    salted = join_lookup(left, lookup, ["name"], "n", how)
    assert "_salt" in physical_plan(salted)
    assert rows(salted) == rows(left.join(lookup, "name", how))


def test_salted_join_spreads_hot_key_across_partitions(spark, facts, as_if_large):
    lookup = spark.sql("VALUES ('hot', 1) AS lookup(name, found)")
    joined = join_lookup(frame(spark, facts), lookup, ["name"], "n")
    partition_sizes = Counter(rows(joined.select(spark_partition_id())))
    assert max(partition_sizes.values()) < partition_sizes.total() / 2


def test_small_lookup_is_broadcast(spark, facts):
    joined = join_lookup(
        frame(spark, facts), spark.sql("SELECT 'hot' AS name"), ["name"], "n"
    )
    assert "Exchange hashpartitioning" not in physical_plan(joined)


def test_running_aggregates_carry_across_partitions(spark, facts, as_if_large):
    expected_row_numbers, expected_maxima = [], []
    for name, group_rows in groupby(sorted(facts), lambda fact: fact[0]):
        group_rows = list(group_rows)
        running_max = accumulate(
            (-99 if v is None else v for _, _, v in group_rows), max, initial=-99
        )
        for row_number, ((_, n, _), prev_max) in enumerate(
            zip(group_rows, running_max), start=1
        ):
            expected_row_numbers.append((name, n, row_number, len(group_rows)))
            expected_maxima.append((name, n, None if prev_max == -99 else prev_max))

    numbered_df = ranking.with_row_number(frame(spark, facts), ["name"], ["n"], "place")
    assert rows(numbered_df, "name", "n", "place", "total") == expected_row_numbers
    running_max_df = ranking.with_running_max(
        frame(spark, facts), ["name"], ["n"], "value"
    )
    assert rows(running_max_df, "name", "n", "before") == expected_maxima


def test_quantiles_and_mean_ranks_are_exact(spark, facts, as_if_large):
    values = sorted(
        value for name, _, value in facts if name == "hot" and value is not None
    )
    hot_key_df = frame(spark, facts).filter("name = 'hot'")
    quantile_exprs = [
        ranking.value_at_rank("value", rank) for rank in ("1", "100", "total")
    ]
    assert rows(
        ranking.histogram(hot_key_df, [], "value").selectExpr(*quantile_exprs)
    ) == [(values[0], values[99], values[-1])]
    ranked_df = ranking.with_mean_rank(hot_key_df, ["name"], "value", "n")
    assert rows(ranked_df, "value", "mean_rank") == [
        (value, values.index(value) + (values.count(value) + 1) / 2) for value in values
    ]


def test_connected_components_resolves_long_chains_with_one_edge_per_task(spark):
    chain = list(range(100, 164))
    Random(5).shuffle(chain)
    edges = [*zip(chain, chain[1:]), *((leaf, 50) for leaf in range(10, 40))]
    edges += [(1, 2), (2, 1), (7, 7)]
    edges_df = spark.createDataFrame(edges, "a int, b int")
    components = connected_components(edges_df, "a", "b", edges_per_task=1)
    assert rows(components) == [
        (2, 1),
        *((node, 10) for node in [*range(11, 40), 50]),
        *((node, 100) for node in range(101, 164)),
    ]
