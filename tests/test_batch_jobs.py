"""Tests for batch job outputs, idempotency and failure recovery. All input lines are synthetic."""

from itertools import product
from pathlib import Path

import pytest

from ratinglab import cli
from ratinglab.operators.history import point_in_time_features
from ratinglab.plans import datasets, ingest, report
from ratinglab.queries import get_available_queries, sql
from ratinglab.sources.replay import restore_movie_file, restore_rating_files
from ratinglab.sources.text import list_delivered_files, parse_rating_lines
from tests.support import (
    assert_tables_equal,
    to_multiset,
    with_injected_failure,
    create_ratings_df,
    run_sql,
    load_sql_definitions,
)


def interrupt(*args, **kwargs):
    raise RuntimeError("interrupted")


def assert_matches_query(df, query_name, tables):
    assert_tables_equal(
        df.toArrow(), run_sql(load_sql_definitions()[query_name], tables.folder)
    )


def test_ingest_is_idempotent(odd, tmp_path):
    inputs = restore_rating_files(odd.rating_lines), restore_movie_file(odd.movie_lines)
    for _ in range(2):
        ingest.ingest_rating_files(odd.spark, *inputs, str(tmp_path))
    assert_matches_query(
        odd.spark.read.parquet(f"{tmp_path}/ratings"), "ingest_rating_files", odd
    )


def test_every_line_is_either_loaded_or_quarantined(odd):
    outputs = ingest.validate_rating_lines(odd.rating_lines)
    assert (
        outputs["ratings"].count() + outputs["quarantine"].count()
        == odd.rating_lines.count()
    )
    reasons = {row.reason for row in outputs["quarantine"].collect()}
    assert reasons == {
        "field_count",
        "user_id",
        "item_id",
        "rating",
        "epoch_s",
        "off_scale",
    }


def test_files_are_appended_exactly_once_after_failure(spark, tmp_path, monkeypatch):
    landing_dir = tmp_path / "inbox"
    landing_dir.mkdir()

    def load_new_files():
        history = ingest.RatingHistory(spark, str(tmp_path))
        history.start_from(create_ratings_df(spark, [(1, 1, 1.0, 1), (1, 1, 7.0, 1)]))
        return history.append_files(list_delivered_files(spark, str(landing_dir)))

    (landing_dir / "a.dat").write_text("2::2::2::2\n")
    (landing_dir / "junk.dat").write_text("nothing valid\n")
    assert load_new_files() == ["a.dat", "junk.dat"]
    (landing_dir / "b[1].dat").write_text("2::2::2::2\n")
    with monkeypatch.context() as patch, pytest.raises(
        RuntimeError, match="interrupted"
    ):
        patch.setattr("ratinglab.sources.filesystem.RemotePath.touch", interrupt)
        load_new_files()
    assert ingest.RatingHistory(spark, str(tmp_path)).read().count() == 2
    assert (load_new_files(), load_new_files()) == (["b[1].dat"], [])
    assert to_multiset(
        ingest.RatingHistory(spark, str(tmp_path)).read()
    ) == to_multiset(
        [(1, 1, 1.0, 1, None), (2, 2, 2.0, 2, "a.dat"), (2, 2, 2.0, 2, "b[1].dat")]
    )


def test_rating_merge_is_atomic_and_idempotent(odd, tmp_path):
    current = ingest.CurrentRatings(odd.spark, str(tmp_path))
    current.start_from(odd.ratings)
    initial_rows = to_multiset(current.read())
    updates_df = parse_rating_lines(odd.rating_lines)
    with pytest.raises(Exception, match="interrupted"):
        current.merge(with_injected_failure(updates_df))
    assert to_multiset(current.read()) == initial_rows
    for _ in range(2):
        current.merge(updates_df)
        assert_matches_query(current.read(), "merge_rating_delivery", odd)


def test_catalogue_merge_is_atomic_and_idempotent(odd, tmp_path):
    catalogue = ingest.Catalogue(odd.spark, str(tmp_path))
    catalogue.start_from(odd.movies)
    with pytest.raises(Exception, match="interrupted"):
        catalogue.merge(with_injected_failure(odd.movie_lines))
    assert to_multiset(catalogue.read().drop("change")) == to_multiset(odd.movies)
    catalogue.merge(odd.movie_lines)
    assert sorted(row.line_no for row in catalogue.quarantine().collect()) == [1, 2, 3]
    merged_rows = to_multiset(catalogue.read().drop("change"))
    catalogue.merge(odd.movie_lines)
    assert (
        to_multiset(catalogue.read().where("change = 'unchanged'").drop("change"))
        == merged_rows
    )


def test_title_consolidation_is_idempotent(odd, tmp_path):
    first_run_df = datasets.consolidate_duplicate_titles(
        odd.train, odd.movies, f"{tmp_path}/first"
    )
    remapped_df = odd.spark.read.parquet(f"{tmp_path}/first/ratings")
    assert to_multiset(remapped_df) == to_multiset(
        first_run_df.select("user_id", "canonical_id", "rating", "epoch_s")
    )
    second_run_df = datasets.consolidate_duplicate_titles(
        remapped_df, odd.movies, f"{tmp_path}/second"
    )
    assert second_run_df.where("canonical_id <> item_id").isEmpty()
    mapping = dict(odd.spark.read.parquet(f"{tmp_path}/first/canonical_ids").collect())
    assert {
        item_id: canonical_id
        for item_id, canonical_id in mapping.items()
        if item_id != canonical_id
    } == {1: -3, 2: -3, 3: -3}


@pytest.mark.parametrize("data", ["odd", "empty"])
def test_report_tables_match_queries_and_overwrite_previous_output(
    request, sample, data, tmp_path
):
    tables = request.getfixturevalue(data)
    report.publish_exploration_report(sample.ratings, sample.movies, str(tmp_path))
    row_counts_df = report.publish_exploration_report(
        tables.ratings, tables.movies, str(tmp_path)
    )
    assert row_counts_df.count() == 12
    for name, _ in row_counts_df.collect():
        assert_matches_query(
            tables.spark.read.parquet(str(tmp_path / name)), name, tables
        )


def test_analyse_accepts_custom_folds_grid_and_excluded_genres(odd, tmp_path):
    inputs = restore_rating_files(odd.rating_lines), restore_movie_file(odd.movie_lines)
    command = ["analyse", *inputs, str(tmp_path)]
    cli.main(
        [
            *command,
            "--folds",
            "2",
            "--grid",
            "1",
            "9",
            "--exclude",
            "Drama",
            "--seed",
            "5",
        ]
    )

    def read_output(table_name):
        return odd.spark.read.parquet(str(tmp_path / table_name))

    assert to_multiset(
        read_output("tuning/fold_scores").select("lam", "fold")
    ) == to_multiset(product((1, 9), (0, 1)))
    assert read_output("datasets/train").where("primary_genre = 'Drama'").isEmpty()
    assert (
        not read_output("datasets/excluded").where("primary_genre = 'Drama'").isEmpty()
    )
    with pytest.raises(ValueError, match="other settings"):
        cli.main(command)


def test_point_in_time_features_are_independent_of_period_length(odd, join_strategy):
    assert_matches_query(
        point_in_time_features(odd.train, 7), "point_in_time_features", odd
    )


def test_cli_lists_and_runs_queries(odd, tmp_path, capsys):
    cli.main(["list"])
    assert len(capsys.readouterr().out.splitlines()) == len(get_available_queries())
    cli.main(
        ["query", "quarantine_rating_lines", odd.folder, "--output", str(tmp_path)]
    )
    assert {path.name for path in tmp_path.glob("[!_]*")} == {
        "ratings",
        "quarantine",
        "result",
    }
    cli.main(["query", "global_mean", odd.folder])
    assert str(odd.train.count()) in capsys.readouterr().out
    with pytest.raises(SystemExit):
        cli.main(["query", "model_lader", odd.folder])
    assert "did you mean model_ladder?" in capsys.readouterr().err
