"""Joins on block-partitioned rows are exact, stay balanced and do not reshuffle the rows."""

import pytest
from pyspark.sql import functions as F

from ratinglab.operators.placement import BLOCK_COL, placed
from ratinglab.session import session_settings
from ratinglab.sources.scratch import materialize
from tests.support import (
    NO_BROADCAST_CONF,
    to_multiset,
    largest_partition_share,
    measure_shuffle_bytes,
)


def test_lookups_on_both_keys_do_not_reshuffle_facts(spark, join_strategy):
    key_exprs = (
        "if(id % 2 = 0, 7, nullif(id % 101, 3)) AS user",
        "nullif(id % 97, 5) AS item",
    )
    facts = materialize(
        spark.range(0, 40_000, 1, 1).selectExpr(*key_exprs, "xxhash64(id) AS load")
    )
    users, items = (
        spark.range(90).selectExpr(f"id AS {key}", f"-id AS of_{key}")
        for key in ("user", "item")
    )
    expected = facts.join(items, "item", "left").join(users, "user", "left")
    with placed(facts, "user", "item", 8) as placement:
        joined = placement.lookup(
            placement.lookup(placement.rows, items, "item"), users, "user"
        )
        assert sum(measure_shuffle_bytes(spark, joined.toArrow)) < facts.count()
        assert largest_partition_share(joined) < 0.2
        assert to_multiset(
            joined.drop(BLOCK_COL).select(*expected.columns)
        ) == to_multiset(expected)
    assert not placement.rows.is_cached


def test_cached_lookup_table_is_shuffled_once_and_totals_cover_all_blocks(spark):
    key_exprs = "if(id % 2 = 0, 7, id % 101) AS user", "id % 97 AS item"
    facts = materialize(spark.range(0, 20_000, 1, 1).selectExpr(*key_exprs))
    items = spark.range(90).selectExpr("id AS item", "-id AS price")
    agg_exprs = [F.count("*").alias("n"), F.sum("price").alias("spent")]
    expected = to_multiset(
        facts.join(items, "item", "left").groupBy("user").agg(*agg_exprs)
    )
    with (
        session_settings(spark, NO_BROADCAST_CONF),
        placed(facts, "user", "item", 4, keeps_tables=True) as placement,
    ):
        joined = placement.lookup(placement.rows, items, "item")
        assert to_multiset(placement.totals(joined, "user", agg_exprs)) == expected
        assert not measure_shuffle_bytes(
            spark, placement.lookup(placement.rows, items, "item").toArrow
        )


def test_hot_key_is_split_evenly_when_blocks_far_outnumber_shuffle_partitions(spark):
    key_exprs = "if(id % 4 = 0, -1, id) AS user", "id % 997 AS item"
    facts = materialize(spark.range(0, 40_000, 1, 1).selectExpr(*key_exprs))
    with (
        session_settings(spark, {"spark.sql.shuffle.partitions": "1"}),
        placed(facts, "user", "item", 32) as placement,
    ):
        assert largest_partition_share(placement.rows) < 1.5 / 32


@pytest.mark.parametrize("null_safe", [False, True])
def test_lookup_on_feature_column_does_not_reshuffle_facts(
    spark, join_strategy, null_safe
):
    columns = "id % 101 AS user", "id % 97 AS item", "nullif(id % 13, 3) AS kind"
    facts = materialize(
        spark.range(0, 40_000, 1, 1).selectExpr(*columns, "xxhash64(id) AS load")
    )
    lookup_df = spark.range(2, 20).selectExpr("nullif(id, 3) AS kind", "-id AS price")
    price_expr = (
        "if(kind < 2, NULL, -coalesce(kind, 3))"
        if null_safe
        else "if(kind < 2, NULL, -kind)"
    )
    with placed(facts, "user", "item", 4) as placement:
        joined = placement.lookup_feature(placement.rows, lookup_df, "kind", null_safe)
        assert sum(measure_shuffle_bytes(spark, joined.toArrow)) < facts.count()
        assert to_multiset(joined.drop(BLOCK_COL)) == to_multiset(
            facts.selectExpr("*", price_expr)
        )
