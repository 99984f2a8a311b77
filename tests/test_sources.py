"""Tests for text files, result tables, scratch space and versioned tables, using synthetic data."""

import gzip
from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pytest

from ratinglab.plans.ingest import read_catalogue
from ratinglab.session import session_settings
from ratinglab.sources import keyed, replay, scratch, text
from ratinglab.sources.keyed import RunningTotalsTable, UpsertTable
from ratinglab.sources.tables import RATING_LINE_SCHEMA, create_small_table, write_table
from ratinglab.sources.versioned import AppendOnlyTable
from tests.support import to_multiset, with_injected_failure

KEY_VALUE_SCHEMA = "key string, value bigint"


def get_table_dir(df) -> Path:
    return Path(urlparse(df.inputFiles()[0]).path).parent


def test_read_ratings_handles_gzip_and_mixed_line_endings(spark, tmp_path):
    (tmp_path / "a+b c.dat").write_bytes(b"\xef\xbb\xbf1::2::3.5::4\r\n\n5::x::1::6")
    (tmp_path / "d.dat.gz").write_bytes(gzip.compress(b"7::8::9::10\n"))
    assert to_multiset(text.read_ratings(spark, str(tmp_path))) == to_multiset(
        [(1, 2, 3.5, 4), (None, None, None, None), (5, None, 1.0, 6), (7, 8, 9.0, 10)]
    )
    file_names = {
        row.file_name for row in text.read_lines(spark, str(tmp_path)).collect()
    }
    assert (
        file_names
        == set(text.list_delivered_files(spark, str(tmp_path)))
        == {"a+b c.dat", "d.dat.gz"}
    )


def test_read_movies_preserves_quotes_and_fills_missing_fields_with_null(
    spark, tmp_path
):
    (tmp_path / "movies.dat").write_text(
        '2::"Quoted" Thing, The (1989)::Comedy\n6::Short\n'
    )
    assert to_multiset(text.read_movies(spark, str(tmp_path))) == to_multiset(
        [(2, '"Quoted" Thing, The (1989)', "Comedy"), (6, "Short", None)]
    )


def test_read_catalogue_keeps_last_line_per_movie_across_file_splits(spark, tmp_path):
    (tmp_path / "1.dat").write_text(
        "".join(f"{i % 7}::take {i}::x\n" for i in range(2000))
    )
    (tmp_path / "2.dat").write_text("3::correction::x\n")
    with session_settings(spark, {"spark.sql.files.maxPartitionBytes": "1500"}):
        titles = dict(read_catalogue(spark, str(tmp_path)).drop("genres").collect())
    assert titles == {i % 7: f"take {i}" for i in range(2000)} | {3: "correction"}


def test_restored_files_match_archived_lines(odd):
    restored_dir = replay.restore_rating_files(odd.rating_lines.repartition(3))
    restored = text.read_lines(odd.spark, restored_dir).select("file_name", "line")
    assert to_multiset(restored) == to_multiset(
        odd.rating_lines.select("file_name", "line")
    )

    lines = text.read_lines(odd.spark, replay.restore_movie_file(odd.movie_lines))
    expected = odd.movie_lines.orderBy("line_no").select("line").collect()
    assert lines.orderBy("line_order").select("line").collect() == expected


def test_restore_preserves_leading_byte_order_mark_on_any_line(spark):
    bom_line = "\ufeff1::2::3::4"
    raw_lines = [
        bom_line,
        bom_line,
        "1::2::3::4",
        "\ufeff",
        f"\ufeff{bom_line}",
        bom_line,
    ] * 3
    rows = [(i, f"{i % 4}.dat", line) for i, line in enumerate(raw_lines)] + [
        (99, "only", bom_line)
    ]
    lines = create_small_table(spark, rows, RATING_LINE_SCHEMA).repartition(3)
    restored = text.read_lines(spark, replay.restore_rating_files(lines))
    assert to_multiset(restored.select("file_name", "line")) == to_multiset(
        lines.drop("line_no")
    )
    restored = text.read_lines(spark, replay.restore_movie_file(lines))
    assert [row.line for row in restored.orderBy("line_order").collect()] == [
        *raw_lines,
        bom_line,
    ]


@pytest.mark.parametrize("file_format", ["parquet", "csv", "json", "orc"])
def test_write_table_round_trips(odd, tmp_path, file_format):
    written_df = write_table(
        odd.movies, str(tmp_path), "movies", file_format=file_format
    )
    assert to_multiset(written_df) == to_multiset(odd.movies)


def test_write_table_overwrites_only_target_table(spark, tmp_path):
    (tmp_path / "notes").write_text("keep me")
    with pytest.raises(FileExistsError):
        write_table(spark.range(1), str(tmp_path), "notes")
    write_table(spark.range(5), str(tmp_path), "numbers")
    assert write_table(spark.range(2), str(tmp_path), "numbers").count() == 2
    for name in ("", "..", "a/b"):
        with pytest.raises(ValueError):
            write_table(spark.range(1), str(tmp_path), name)
    assert (tmp_path / "notes").read_text() == "keep me"


def test_scratch_tables_remain_in_checkpoint_dir_until_released(spark, tmp_path):
    with session_settings(
        spark, {"spark.sql.legacy.setCommandRejectsSparkCoreConfs": "false"}
    ):
        with session_settings(spark, {scratch.CHECKPOINT_SETTING: str(tmp_path)}):
            unscoped_df = scratch.materialize(spark.range(3))
            with scratch.scratch_scope(spark):
                scoped_dir = get_table_dir(scratch.materialize(spark.range(3)))
                assert scoped_dir.exists()
    unscoped_dir = get_table_dir(unscoped_df)
    assert (
        unscoped_dir.is_relative_to(tmp_path)
        and unscoped_dir.exists()
        and not scoped_dir.exists()
    )
    scratch.release_materialized(unscoped_df)
    assert not unscoped_dir.exists() and tmp_path.exists()


def test_release_materialized_rejects_non_scratch_tables(odd):
    with pytest.raises(KeyError):
        scratch.release_materialized(odd.ratings)


@pytest.mark.parametrize(
    "master", ["yarn", "spark://host:7077", "local-cluster[2,1,1024]"]
)
def test_cluster_requires_shared_checkpoint_dir(master):
    context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    with pytest.raises(ValueError, match=scratch.CHECKPOINT_SETTING):
        scratch.get_checkpoint_root(SimpleNamespace(conf={}, sparkContext=context))


def test_appends_are_atomic_and_idempotent(spark, tmp_path):
    table = AppendOnlyTable(spark, str(tmp_path), KEY_VALUE_SCHEMA)
    df = create_small_table(spark, [("a", 1)], KEY_VALUE_SCHEMA)
    assert table.read().collect() == []
    table.append(df, 0)
    table.append(df, 0)
    with pytest.raises(Exception, match="interrupted"):
        table.append(with_injected_failure(df), 1)
    assert table.read().count() == 1
    table.append(df, 1)
    assert (table.read().count(), table.read_versions([0]).count()) == (2, 1)


@pytest.mark.parametrize("compact_every", [1, 2, 100])
def test_upsert_and_delete_results_are_independent_of_compaction_interval(
    spark, tmp_path, compact_every
):
    table = UpsertTable(
        spark,
        str(tmp_path),
        KEY_VALUE_SCHEMA,
        ["key"],
        deleted_if="value < 0",
        compact_every=compact_every,
    )
    table.start_from(
        create_small_table(spark, [("a", 1), ("b", 1), (None, 1)], KEY_VALUE_SCHEMA)
    )
    snapshots = [{"a": 1, "b": 1, None: 1}]
    for changes in ({"a": 2, "c": None}, {"b": -1, None: 3}, {"b": 4, "d": -1}):
        table.merge(create_small_table(spark, changes.items(), KEY_VALUE_SCHEMA))
        snapshots.append(
            {
                key: value
                for key, value in (snapshots[-1] | changes).items()
                if value != -1
            }
        )
    assert [to_multiset(table.read(before=version)) for version in range(4)] == [
        to_multiset(snapshot.items()) for snapshot in snapshots
    ]


def test_precedence_columns_override_merge_order(spark, tmp_path):
    table = UpsertTable(
        spark, str(tmp_path), KEY_VALUE_SCHEMA, ["key"], precedence=["value"]
    )
    table.start_from(
        create_small_table(spark, [("a", 5), ("a", 2), ("b", 1)], KEY_VALUE_SCHEMA)
    )
    table.merge(
        create_small_table(spark, [("a", 4), ("b", 3), ("b", 2)], KEY_VALUE_SCHEMA)
    )
    assert to_multiset(table.read()) == to_multiset([("a", 5), ("b", 3)])


def test_running_totals_merge_is_idempotent_per_version(spark, tmp_path):
    table = RunningTotalsTable(
        spark, str(tmp_path), KEY_VALUE_SCHEMA, ["key"], compact_every=2
    )
    for version in (0, 1, 1, 0, 2):
        table.merge(
            create_small_table(
                spark, [("a", 10**version), (None, 1)], KEY_VALUE_SCHEMA
            ),
            version,
        )
    assert to_multiset(table.read()) == to_multiset([("a", 111), (None, 3)])


def test_small_merges_avoid_full_table_scan_and_rewrite(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(keyed, "GRACE_VERSIONS", 1)
    schema = "key bigint, value bigint"
    table = UpsertTable(
        spark, str(tmp_path), schema, ["key"], (), "value < 0", bucket="key % 4"
    )
    table.start_from(
        spark.range(200_000).selectExpr("id AS key", "abs(xxhash64(id)) AS value")
    )
    base_files = set(table.read().inputFiles())
    for i in range(20):
        changes = create_small_table(spark, [(4 * i, i), (400 + 4 * i, -1)], schema)
        table.merge(changes)

    assert all(
        "table_bucket=0" in path for path in table.history(near=changes).inputFiles()
    )
    assert base_files < set(table.read().inputFiles())
    assert (
        len(list(tmp_path.rglob("*.parquet")))
        == len(table.read().inputFiles())
        < len(base_files) + 8
    )
    assert table.read().count() == 200_000 - 20
    assert to_multiset(table.read().where("value < 20")) == to_multiset(
        (4 * n, n) for n in range(20)
    )


def test_compaction_never_deletes_files_from_earlier_process(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(keyed, "GRACE_VERSIONS", 0)
    increment = create_small_table(spark, [("a", 1)], KEY_VALUE_SCHEMA)
    RunningTotalsTable(spark, str(tmp_path), KEY_VALUE_SCHEMA, ["key"]).merge(increment)
    existing_files = set(tmp_path.rglob("*.parquet"))
    table = RunningTotalsTable(
        spark, str(tmp_path), KEY_VALUE_SCHEMA, ["key"], compact_every=1
    )
    table.merge(increment)
    assert table.read().collect() == [("a", 2)] and existing_files < set(
        tmp_path.rglob("*.parquet")
    )
