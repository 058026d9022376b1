"""Test custom operators against the equivalent built-in window functions and joins."""

import random
from datetime import datetime, timedelta

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    col,
    count,
    desc,
    desc_nulls_last,
    lit,
    ntile,
    nullif,
    rank,
    row_number,
    spark_partition_id,
    when,
)

from cartpath.operators import joins
from cartpath.operators.components import connected_components
from cartpath.operators.joins import KeyFilter, SkewAwareLookup, salted_join
from cartpath.operators.ranking import Distribution, add_row_number, add_rank
from cartpath.operators.timeline import with_neighbour_minima
from cartpath.sources.literals import create_local_dataframe
from tests.compare import assert_same_rows

pytestmark = pytest.mark.usefixtures("as_on_a_cluster")


def create_skewed_scores_df(spark, n_rows: int):
    """Create a skewed DataFrame in which a third of the rows share one value of `a`."""
    rng = random.Random(n_rows)
    rows = [
        (key, rng.randrange(40) if key % 3 else 7, rng.random())
        for key in range(n_rows)
    ]
    return create_local_dataframe(spark, rows, "key bigint, a bigint, b double")


def test_row_number_matches_global_window(spark):
    df = create_skewed_scores_df(spark, 500)
    order_by = (desc("a"), "key")
    numbered_df, n_rows = add_row_number(df, order_by, "place")
    assert n_rows == 500
    assert_same_rows(
        numbered_df,
        df.withColumn("place", row_number().over(Window.orderBy(*order_by))),
    )


@pytest.mark.parametrize("descending", [False, True])
def test_rank_and_running_sum_match_global_window(spark, descending):
    df = create_skewed_scores_df(spark, 500).withColumn("a", nullif("a", lit(3)))
    window = Window.orderBy(desc_nulls_last("a") if descending else asc_nulls_last("a"))
    assert_same_rows(
        add_rank(df, "a", descending=descending, name="rank", so_far=col("key")),
        df.select("*", rank().over(window), F.sum("key").over(window)),
    )


def test_rank_distributes_ties_across_partitions(spark):
    ranked_df = add_rank(
        create_skewed_scores_df(spark, 600), "a", descending=True, name="rank"
    ).withColumn("task", spark_partition_id())
    assert len({row.task for row in ranked_df.collect() if row.a == 7}) > 4


@pytest.mark.parametrize("n_rows", [0, 3, 503])
def test_with_tiles_matches_ntile(spark, n_rows):
    df = create_skewed_scores_df(spark, n_rows)
    assert_same_rows(
        Distribution(df, ["a", "b"], "key").with_tiles(7, by_a="a", by_b="b"),
        df.select(
            "*", *(ntile(7).over(Window.orderBy(measure, "key")) for measure in "ab")
        ),
    )


def test_neighbour_minima_match_window_across_hour_boundaries(spark):
    rng = random.Random(0)
    key_minutes = {(rng.choice("aaabc"), rng.randrange(3000)) for _ in range(400)}
    events = [
        (key, datetime(2019, 10, 5) + timedelta(minutes=minute), minute % 17 == 0)
        for key, minute in key_minutes
    ]
    events = create_local_dataframe(
        spark, events, "key string, time timestamp_ntz, wanted boolean"
    )
    target_time = when(col("wanted"), col("time"))
    window = Window.partitionBy("key").orderBy("time")
    assert_same_rows(
        with_neighbour_minima(
            events,
            ["key"],
            ["time"],
            later={"next": target_time},
            earlier={"first": target_time},
        ),
        events.select(
            "*",
            F.min(target_time).over(window.rowsBetween(1, Window.unboundedFollowing)),
            F.min(target_time).over(window.rowsBetween(Window.unboundedPreceding, -1)),
        ),
    )


@pytest.mark.parametrize("max_bytes", [100, 100_000])
def test_key_filter_splits_exactly_and_respects_broadcast_threshold(
    spark, monkeypatch, capsys, max_bytes
):
    monkeypatch.setattr(joins, "MAX_BROADCAST_BYTES", max_bytes)
    df = spark.range(2000).select(nullif("id", lit(0)).alias("key"))
    predicate = "(key is null or key % 20 = 1)"
    key_filter = KeyFilter(df.filter(predicate), ["key"])
    assert_same_rows(key_filter.matching(df), df.filter(predicate))
    assert_same_rows(key_filter.others(df), df.filter(f"not {predicate}"))
    key_filter.matching(df).explain()
    assert ("Broadcast" in capsys.readouterr().out) == (max_bytes > 100)


def test_salted_join_matches_unsalted_result_and_distributes_hot_key(spark):
    df = create_skewed_scores_df(spark, 600).withColumn("a", nullif("a", lit(7)))
    joined = salted_join(df, df.groupBy("a").count(), ["a"], "key").withColumn(
        "task", spark_partition_id()
    )
    joined = joined.collect()
    assert_same_rows(
        (row[:-1] for row in joined),
        df.select("*", count("*").over(Window.partitionBy("a"))),
    )
    assert len({row.task for row in joined if row.a is None}) > 4


@pytest.mark.parametrize("max_bytes", [100, 100_000])
def test_lookup_respects_broadcast_threshold(spark, monkeypatch, capsys, max_bytes):
    monkeypatch.setattr(joins, "MAX_BROADCAST_BYTES", max_bytes)
    df = create_skewed_scores_df(spark, 600).withColumn("a", nullif("a", lit(7)))
    joined_df = SkewAwareLookup(df.groupBy("a").count(), ["a"]).joined_to(
        df, spread="key"
    )
    joined_df.explain()
    assert ("Broadcast" in capsys.readouterr().out) == (max_bytes > 100)
    assert_same_rows(
        joined_df, df.select("*", count("*").over(Window.partitionBy("a")))
    )


def test_absent_from_returns_only_unmatched_rows(spark):
    ddl = "name string, price double"
    existing_df = create_local_dataframe(spark, [(None, 1.0), ("a", 0.0)], ddl)
    incoming_df = create_local_dataframe(
        spark, [(None, 1.0), ("a", -0.0), ("", 1.0), ("a", None)], ddl
    )
    assert_same_rows(
        KeyFilter(incoming_df, ["name", "price"]).absent_from(existing_df),
        [("", 1.0), ("a", None)],
    )


@pytest.mark.parametrize(
    ("chain_length", "edges_per_chunk"), [(12, 1), (3000, 100_000)]
)
def test_connected_components_handles_long_chains_and_large_stars(
    spark, chain_length, edges_per_chunk
):
    chain = random.Random(0).sample(range(chain_length), chain_length)
    leaves = range(10_000, 10_300)
    edges = [
        *zip(chain, chain[1:]),
        *((2**63 - 1, leaf) for leaf in leaves),
        (-5, -5),
        (-1, -2),
        (-2, -1),
    ]
    expected = (
        dict.fromkeys(chain, 0)
        | dict.fromkeys([2**63 - 1, *leaves], 10_000)
        | {-1: -2, -2: -2}
    )
    components_df = connected_components(
        create_local_dataframe(spark, edges, "a bigint, b bigint"), edges_per_chunk
    )
    assert_same_rows(components_df, expected.items())
