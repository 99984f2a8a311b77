"""Tests for sampling, holdouts and folds: exact sizes, unbiased sampling and row order independence."""

import hashlib
import random
from collections import Counter
from fractions import Fraction
from functools import partial
from math import ceil

import numpy as np
import pytest
from pyspark.sql import functions as F

from ratinglab.operators import splits
from ratinglab.operators.features import FEATURE_COLUMNS, add_features
from ratinglab.plans import datasets
from ratinglab.session import session_settings
from ratinglab.sources.tables import RATING_COLUMNS
from tests.support import (
    NO_BROADCAST_CONF,
    to_multiset,
    physical_plan,
    create_ratings_df,
    recorded_writes,
)


def test_sample_size_is_not_inflated_by_floating_point_error(spark):
    ratings_df = create_ratings_df(
        spark, [(user_id, 1, 3.0, 0) for user_id in range(100)]
    )
    assert splits.stratified_sample(ratings_df, share=0.07).where("drawn").count() == 7


def test_duplicate_rows_are_sampled_at_the_same_rate_as_unique_rows(spark):
    ratings_df = create_ratings_df(
        spark, [(0, 1, 3.0, 0)] * 2000 + [(n, 1, 3.0, n) for n in range(1, 4001)]
    )
    samples = [
        to_multiset(splits.stratified_sample(ratings_df, seed=seed).where("drawn"))
        for seed in (1, 2)
    ]
    assert samples[0] != samples[1]
    for sample in samples:
        assert 160 < sample[0, 1, 3.0, 0, 1, True] < 240


@pytest.mark.parametrize(
    "split", [splits.stratified_sample, splits.three_way_split, splits.assign_folds]
)
def test_splits_are_independent_of_row_order_and_partitioning(odd, split):
    shuffled_df = odd.train.repartition(5, "epoch_s").sortWithinPartitions(
        F.desc("item_id")
    )
    assert to_multiset(split(shuffled_df)) == to_multiset(split(odd.train))


def test_fold_sizes_differ_by_at_most_one(odd):
    sizes = dict(
        splits.assign_folds(odd.train, n_folds=7).groupBy("fold").count().collect()
    )
    assert sorted(sizes) == list(range(7))
    assert max(sizes.values()) - min(sizes.values()) <= 1


@pytest.fixture(params=["listed", "broadcast", "shuffled"])
def cold_keys(request, spark, monkeypatch):
    """Run a test with each cold-start key lookup strategy: key list, broadcast join and shuffle join."""
    if request.param != "listed":
        monkeypatch.setattr(splits, "MAX_LISTED_KEYS", 0)
    with session_settings(
        spark, NO_BROADCAST_CONF if request.param == "shuffled" else {}
    ):
        yield


def test_fully_sampled_users_and_movies_are_reassigned_to_training(spark, cold_keys):
    ratings_df = create_ratings_df(
        spark, [(1, 1, 3.0, 0), (2, 2, 3.0, 0), (1, 2, 3.0, 1), (1, 9, 3.0, 1)]
    )
    ratings_df = ratings_df.union(
        create_ratings_df(spark, [(2, 9, 3.0, 1), (8, 1, 3.0, 1)])
    )
    labelled_df = splits.assign_warm_holdout(
        ratings_df.withColumn("drawn", F.col("epoch_s") == 1)
    )
    assert labelled_df.where("split = 'holdout'").select(
        "user_id", "item_id"
    ).collect() == [(1, 2)]


def test_model_datasets_preserve_rows_add_features_and_avoid_cold_start(
    tables, tmp_path
):
    labelled_df = datasets.prepare_model_datasets(
        tables.train, tables.movies, str(tmp_path)
    )
    assert to_multiset(labelled_df.select(*RATING_COLUMNS)) == to_multiset(tables.train)
    pdf = labelled_df.toPandas()
    unsampled_pdf = pdf[~pdf.drawn]
    is_warm = pdf.user_id.isin(unsampled_pdf.user_id) & pdf.item_id.isin(
        unsampled_pdf.item_id
    )
    assert ((pdf.split == "holdout") == (pdf.drawn & is_warm)).all()
    for name in ("dev", "holdout"):
        written_df = tables.spark.read.parquet(str(tmp_path / name))
        split_df = labelled_df.where(F.col("split") == name).select(*RATING_COLUMNS)
        assert written_df.columns == [*RATING_COLUMNS, *FEATURE_COLUMNS]
        assert to_multiset(written_df) == to_multiset(
            add_features(split_df, tables.movies)
        )


def test_each_split_partition_can_be_read_independently(sample, tmp_path):
    datasets.write_three_way_split(sample.train, str(tmp_path))
    train_pdf, *eval_pdfs = (
        sample.spark.read.parquet(f"{tmp_path}/splits/split={name}").toPandas()
        for name in ("train", "validation", "holdout")
    )
    split_fractions = [
        len(pdf) / sample.train.count() for pdf in (train_pdf, *eval_pdfs)
    ]
    assert split_fractions == pytest.approx([0.81, 0.09, 0.1], abs=0.002)
    for pdf in eval_pdfs:
        assert (
            pdf.user_id.isin(train_pdf.user_id).all()
            and pdf.item_id.isin(train_pdf.item_id).all()
        )


def test_rejected_test_rows_are_appended_to_training(odd, tmp_path):
    flagged_df = datasets.write_warm_test_set(odd.train, odd.probe, str(tmp_path))
    test, train = (
        to_multiset(odd.spark.read.parquet(str(tmp_path / name)))
        for name in ("test", "train")
    )
    assert (
        test
        == to_multiset(flagged_df.where("kept").select(*RATING_COLUMNS))
        != to_multiset(odd.probe)
    )
    assert test + train == to_multiset(odd.train) + to_multiset(odd.probe)


def test_three_way_split_materializes_only_sampled_rows(sample):
    with recorded_writes() as written_dfs:
        splits.three_way_split(sample.train)
    assert max(df.count() for df in written_dfs) < 0.12 * sample.train.count()


def with_read_counter(rows):
    """Return a pass-through DataFrame and an accumulator that counts the rows read from it."""
    rows_read = rows.sparkSession.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_read.add(batch.num_rows)
            yield batch

    return rows.mapInArrow(count_rows, rows.schema), rows_read


@pytest.mark.parametrize(
    ("split", "n_passes"),
    [
        (splits.three_way_split, 4),
        (
            lambda rows: splits.three_way_split(
                rows, trainable=F.col("item_id") % 3 > 0
            ),
            4,
        ),
        (
            lambda rows: splits.split_holdout_by_digest(
                rows, splits.row_digest("holdout")
            ),
            3,
        ),
        (lambda rows: splits.three_way_split(rows).where("split != 'train'"), 3),
    ],
)
def test_splits_scan_input_expected_number_of_times(sample, split, n_passes):
    ratings_df, rows_read = with_read_counter(sample.train)
    labelled_df = split(ratings_df)
    labelled_df.write.format("noop").mode("overwrite").save()
    assert rows_read.value == n_passes * sample.train.count()
    assert "Exchange" not in physical_plan(labelled_df)


def test_three_way_split_plan_references_input_once(sample):
    ratings_df, _ = with_read_counter(sample.train)
    plan = (
        splits.three_way_split(ratings_df)._jdf.queryExecution().analyzed().toString()
    )
    assert plan.count("MapInArrow") == 1


def plain_holdout(rows, salt, share):
    """Compute reference (holdout, remaining) rows in Python by sorting each stratum by hash."""

    def sort_key(row):
        return (
            hashlib.md5(f"1:{salt}:{row[0]}:{row[1]}:{row[3]}".encode()).hexdigest(),
            row[2],
        )

    bin_edges = np.unique(
        np.quantile([row[2] for row in rows] or [0], [0, 0.25, 0.5, 0.75, 1])
    )
    sampled, unsampled = [], []
    for stratum in range(1, 5):
        stratum_rows = sorted(
            (row for row in rows if max(1, sum(bin_edges < row[2])) == stratum),
            key=sort_key,
        )
        sample_size = ceil(Fraction(str(share)) * len(stratum_rows))
        sampled += stratum_rows[:sample_size]
        unsampled += stratum_rows[sample_size:]
    warm_users = {row[0] for row in unsampled}
    warm_items = {row[1] for row in unsampled}
    holdout = [row for row in sampled if row[0] in warm_users and row[1] in warm_items]
    return holdout, list((Counter(rows) - Counter(holdout)).elements())


@pytest.mark.parametrize(
    ("share", "n_rows", "n_copies"), [(0.1, 2000, 9000), (0.45, 30, 0)]
)
def test_three_way_split_matches_reference_implementation(
    spark, cold_keys, share, n_rows, n_copies
):
    randint = random.Random(n_rows).randint
    rows = [
        (randint(1, n_rows // 4), randint(1, 9), randint(1, 10) / 2, randint(0, 2))
        for _ in range(n_rows)
    ]
    rows += [(1, 1, 3.0, epoch_s) for epoch_s in range(n_copies // 300)] * 300
    trainable = F.when(F.col("item_id") != 8, F.col("item_id") != 9)
    labelled_df = splits.three_way_split(
        create_ratings_df(spark, rows), share, trainable=trainable
    )

    split_holdout = partial(plain_holdout, share=share)
    holdout, remaining = split_holdout(rows, "holdout")
    validation, train = split_holdout(
        [row for row in remaining if row[1] < 8], "validation"
    )
    excluded = [row for row in remaining if row[1] >= 8]
    expected = {
        "holdout": holdout,
        "validation": validation,
        "train": train,
        "excluded": excluded,
    }
    assert to_multiset(labelled_df) == to_multiset(
        (*row, name) for name, subset in expected.items() for row in subset
    )
