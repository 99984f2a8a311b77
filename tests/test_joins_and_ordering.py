"""Lookup joins and row numbering are exact and stay balanced when one key holds half the rows."""

import pytest
from pyspark.sql import functions as F

from ratinglab.operators import joins, ordering, relational
from ratinglab.queries.evaluation import fit_and_score
from ratinglab.session import session_settings
from ratinglab.sources.scratch import materialize
from ratinglab.sources.tables import create_small_table
from tests.support import (
    NO_BROADCAST_CONF,
    to_multiset,
    with_injected_failure,
    count_spark_jobs,
    largest_partition_share,
    physical_plan,
)

# Stop AQE from coalescing the small test partitions, which would hide any skew.
NO_COALESCE_CONF = {
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.shuffle.partitions": "16",
}


def create_skewed_facts_df(spark, hot_key="7"):
    return spark.range(0, 40_000, 1, 32).selectExpr(
        f"if(id % 2 = 0, {hot_key}, id % 1001) AS key"
    )


def labels(spark):
    return spark.range(900).selectExpr(
        "nullif(id, 0) AS key", "concat('n', id) AS label"
    )


@pytest.mark.parametrize("null_safe", [False, True])
@pytest.mark.parametrize("how", ["left", "inner", "left_semi", "left_anti"])
def test_lookup_matches_plain_join(spark, join_strategy, how, null_safe):
    facts = create_skewed_facts_df(spark).union(create_skewed_facts_df(spark, "NULL"))
    lookup_df = labels(spark)
    condition = F.expr("key <=> other" if null_safe else "key = other")
    expected = facts.join(
        lookup_df.withColumnRenamed("key", "other"), condition, how
    ).drop("other")
    actual = joins.lookup(facts, lookup_df, "key", how, null_safe)
    assert to_multiset(relational.distinct_rows(actual)) == to_multiset(
        relational.distinct_rows(expected)
    )


@pytest.mark.parametrize("hot_key", ["7", "NULL"])
def test_lookup_spreads_identical_hot_key_rows_across_partitions(spark, hot_key):
    facts = create_skewed_facts_df(spark, hot_key)
    lookup_df = labels(spark)
    with session_settings(spark, NO_BROADCAST_CONF | NO_COALESCE_CONF):
        assert largest_partition_share(facts.join(lookup_df, "key", "left")) > 0.5
        assert largest_partition_share(joins.lookup(facts, lookup_df, "key")) < 0.15


def test_lookup_shuffles_facts_once_for_multiple_large_tables(spark):
    lookup_dfs = [labels(spark), labels(spark).toDF("key", "second")]
    with session_settings(spark, NO_BROADCAST_CONF):
        joined = joins.lookup(create_skewed_facts_df(spark), lookup_dfs, "key")
        assert physical_plan(joined).count("Exchange hashpartitioning") == 3


def test_repeated_lookup_matches_join_and_unpersists_cache(spark, join_strategy):
    facts = create_skewed_facts_df(spark)
    cached_before = spark.sparkContext._jsc.getPersistentRDDs().size()
    with joins.repeated_lookup(facts, "key", labels(spark)) as join:
        for lookup_df in (labels(spark), labels(spark).where("key < 10")):
            expected = relational.distinct_rows(facts.join(lookup_df, "key"))
            assert to_multiset(
                relational.distinct_rows(join(lookup_df))
            ) == to_multiset(expected)
    assert spark.sparkContext._jsc.getPersistentRDDs().size() <= cached_before


@pytest.mark.parametrize(
    "nested",
    [
        "struct(id, TEXT)",
        "array(array(TEXT))",
        "array(named_struct('a`b', TEXT))",
        "map(id, TEXT)",
    ],
)
def test_fits_broadcast_measures_strings_in_nested_types(spark, nested):
    df = materialize(spark.range(100_000)).where("id < 500")
    short_df, long_df = (
        df.selectExpr(nested.replace("TEXT", f"repeat(id, {n})")) for n in (1, 200)
    )
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "16k"}):
        assert joins.fits_broadcast(short_df) and not joins.fits_broadcast(long_df)


def test_fits_broadcast_compares_measured_size_to_threshold(spark):
    narrow_df = materialize(spark.range(100_000)).where("id < 1000")
    string_df = narrow_df.selectExpr("id", "repeat('x', 500) AS text")
    array_df = narrow_df.selectExpr("id", "array_repeat(id, 50) AS values")
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "16k"}):
        assert joins.fits_broadcast(narrow_df)
        assert not joins.fits_broadcast(string_df) and not joins.fits_broadcast(
            array_df
        )
    with session_settings(spark, NO_BROADCAST_CONF):
        assert not joins.fits_broadcast(narrow_df)


def test_fits_broadcast_caches_size_and_skips_scanning_large_files(spark):
    df = materialize(spark.range(100_000).selectExpr("xxhash64(id) AS id"))
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "16k"}):
        assert count_spark_jobs(spark, lambda: joins.fits_broadcast(df)) == 0
        assert (
            count_spark_jobs(spark, lambda: joins.fits_broadcast(df.where("id > 0")))
            > 0
        )
        assert (
            count_spark_jobs(spark, lambda: joins.fits_broadcast(df.where("id > 0")))
            == 0
        )


def test_lookup_computes_expensive_facts_once(spark):
    n_computed = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            n_computed.add(len(batch))
            yield batch

    facts = create_skewed_facts_df(spark).mapInArrow(count_rows, "key bigint")
    with session_settings(spark, NO_BROADCAST_CONF):
        assert joins.lookup(facts, labels(spark), "key").count() == n_computed.value


def test_precounted_hot_keys_mitigate_skew_without_scanning_facts(spark):
    facts = create_skewed_facts_df(spark)
    hot_keys = joins.PrecountedHotKeys(
        materialize(facts.groupBy("key").count()), "count"
    )
    with session_settings(spark, NO_BROADCAST_CONF | NO_COALESCE_CONF):
        joins.lookup(
            with_injected_failure(facts), labels(spark), "key", hot_keys=hot_keys
        )
        joined = joins.lookup(facts, labels(spark), "key", hot_keys=hot_keys)
        assert largest_partition_share(joined) < 0.15


@pytest.mark.parametrize("hot_key", ["7", "NULL", "id"])
def test_finds_duplicate_key_rows_without_partition_skew(spark, hot_key):
    df = create_skewed_facts_df(spark, hot_key).union(spark.range(-5, 0))
    with session_settings(spark, NO_COALESCE_CONF):
        duplicates = joins.find_duplicate_key_rows(df, "key")
        assert largest_partition_share(duplicates) < 0.15
    assert to_multiset(duplicates) == {
        row: n for row, n in to_multiset(df).items() if n > 1
    }


def test_fit_without_broadcasts_has_bounded_job_count(larger_sample):
    spark = larger_sample.spark
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "1k"}):
        assert (
            count_spark_jobs(
                spark, lambda: fit_and_score(spark, larger_sample.folder).collect()
            )
            <= 55
        )


def test_global_row_number_follows_sort_order_and_splits_ties_across_tasks(spark):
    with session_settings(spark, NO_COALESCE_CONF):
        numbered = ordering.with_global_row_number(
            create_skewed_facts_df(spark), [F.desc("key")]
        )
    pdf = numbered.toPandas().sort_values("position")
    assert pdf.position.tolist() == list(range(1, 40_001))
    assert pdf.key.is_monotonic_decreasing
    assert (
        numbered.groupBy(F.input_file_name()).count().agg(F.max("count")).first()[0]
        < 6000
    )


def test_top_k_limits_groups_before_shuffle(spark):
    df = spark.range(100).selectExpr("id", "id DIV 97 AS part")
    top_df = ordering.top_k(df, ["part"], [F.desc("id")], 2)
    assert to_multiset(top_df) == to_multiset(
        [(96, 0, 1), (95, 0, 2), (99, 1, 1), (98, 1, 2)]
    )
    assert "row_number(), 2, Partial" in physical_plan(top_df)


@pytest.mark.parametrize("copies", [1, 100, 101, 2500])
def test_duplicates_are_numbered_without_gaps(spark, copies):
    df = create_small_table(spark, [(None,)] * copies + [("b",)] * 2, "key string")
    numbered = ordering.number_duplicates(df, "copy", chunk=100)
    assert to_multiset(numbered) == to_multiset(
        [(None, i) for i in range(copies)] + [("b", 0), ("b", 1)]
    )
    assert copies < 2500 or largest_partition_share(numbered) < 0.4


def test_find_missing_rows_is_null_safe_and_keeps_duplicates(spark):
    left = create_small_table(
        spark, [(1, None)] + [(2, "a"), (3, "a")] * 2, "n int, s string"
    )
    right = create_small_table(
        spark, [(None, 1, 0), ("a", 2, 0)], "s string, n int, extra int"
    )
    assert to_multiset(relational.find_missing_rows(left, right)) == to_multiset(
        [(3, "a"), (3, "a")]
    )


def test_nulls_sort_last_in_both_directions(spark):
    df = create_small_table(spark, [(2,), (None,), (1,)], "n int")
    assert relational.sort_rows(df, "n").collect() == [(1,), (2,), (None,)]
    assert relational.sort_rows(df, "-n").collect() == [(2,), (1,), (None,)]


def test_columns_are_selected_by_position_and_unioned_by_name(spark):
    df = create_small_table(spark, [(1, 2)], "a int, b int")
    swapped = relational.select_columns(df, {"b": 2, "a": "a"})
    assert swapped.collect() == [(2, 1)]
    assert relational.append_rows(df, swapped).collect() == [(1, 2), (1, 2)]
