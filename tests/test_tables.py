"""Test FolderTable upserts, replays, crash recovery and compaction."""

import json
import shutil
from pathlib import Path

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import expr

from airledger.sources import folders, tables
from airledger.sources.tables import FolderTable, Layout
from tests.builders import timestamp_at, make_df
from tests.compare import values

SCHEMA = {"id": "string", "size": "int", "colour": "string"}
UNPARTITIONED_LAYOUT = Layout("things", SCHEMA, key=("id",))
DAILY_LAYOUT = Layout(
    "things", {"utc_day": "date"} | SCHEMA, key=("utc_day", "id"), by_day=True
)


@pytest.fixture
def table(spark, tmp_path):
    return FolderTable(spark, str(tmp_path), UNPARTITIONED_LAYOUT)


def make_unpartitioned_df(spark, *rows):
    return make_df(spark, SCHEMA, (dict(zip(SCHEMA, row)) for row in rows))


def content(table, **options):
    return values(table.read(**options), *SCHEMA)


def test_unwritten_table_reads_as_empty_with_schema(table):
    assert not table.exists()
    assert table.read().dtypes == list(SCHEMA.items())
    assert content(table) == []


def test_last_write_wins_per_supplied_column(spark, table):
    table.upsert(
        make_unpartitioned_df(
            spark, ("a", 1, "red"), ("b", 2, "blue"), ("c", 3, "green")
        )
    )
    table.upsert(
        make_unpartitioned_df(spark, ("a", 9), ("b", None), ("d", 4)).drop("colour")
    )
    expected = [("a", 9, "red"), ("b", None, "blue"), ("c", 3, "green"), ("d", 4, None)]
    assert content(table) == expected


def test_partial_upsert_merges_with_existing_rows_in_one_shuffle(
    spark, table, monkeypatch, capsys
):
    table.upsert(
        make_unpartitioned_df(
            spark, ("a", 1, "red"), ("b", 2, "blue"), (None, 3, "green")
        )
    )
    written_dfs = []
    monkeypatch.setattr(
        FolderTable, "append", lambda _, df, label: written_dfs.append(df)
    )
    table.upsert(
        make_unpartitioned_df(spark, ("a", 7), ("c", 8), (None, 9)).drop("colour")
    )
    (df,) = written_dfs
    df.explain()
    plan = capsys.readouterr().out
    assert plan.count("Exchange") == plan.count("Exchange rangepartitioning") == 1
    assert values(df, "size", "colour") == [(7, "red"), (8, None), (9, None)]


def test_precedence_columns_override_write_order(spark, tmp_path):
    table = FolderTable(
        spark, str(tmp_path), Layout("things", SCHEMA, ("id",), ("size",))
    )
    table.upsert(
        make_unpartitioned_df(
            spark, ("a", 5, "first"), ("b", 5, "first"), ("c", 5, "first")
        )
    )
    table.upsert(
        make_unpartitioned_df(
            spark, ("a", 4, "second"), ("b", 5, "second"), ("c", None, "second")
        )
    )
    assert values(table.read(), "id", "colour") == [
        ("a", "first"),
        ("b", "second"),
        ("c", "first"),
    ]


def test_labelled_write_is_idempotent_after_compaction(spark, tmp_path):
    feed = FolderTable(spark, str(tmp_path), Layout("feed", SCHEMA))
    feed.append(make_unpartitioned_df(spark, ("a", 1)), "first")
    feed.append(make_unpartitioned_df(spark, ("a", 1)), "second")
    feed.compact()
    feed.append(make_unpartitioned_df(spark, ("a", 1)), "first")
    assert content(feed) == [("a", 1, None)] * 2


def test_replay_can_read_snapshot_before_its_own_write(spark, table):
    table.upsert(make_unpartitioned_df(spark, ("a", 1)), "first")
    table.upsert(make_unpartitioned_df(spark, ("a", 2)), "second")
    table.compact()
    assert content(table, before="first") == []
    assert content(table, before="second") == [("a", 1, None)]
    assert content(table, before="third") == [("a", 2, None)]


def test_failed_write_is_not_visible_and_can_be_retried(spark, table):
    table.upsert(make_unpartitioned_df(spark, ("a", 1)))
    failing_df = (
        make_unpartitioned_df(spark, ("a", 2))
        .repartition(2)
        .withColumn("size", expr("size DIV 0"))
    )
    with pytest.raises(PySparkException):
        table.replace(failing_df, "retry")
    assert content(table) == [("a", 1, None)]
    table.replace(make_unpartitioned_df(spark, ("b", 3)), "retry")
    assert content(table) == [("b", 3, None)]


def test_small_tables_auto_compact_without_deleting_files(spark, table, monkeypatch):
    monkeypatch.setattr(tables, "WRITES_BETWEEN_COMPACTIONS", 2)
    for size in range(4):
        table.upsert(make_unpartitioned_df(spark, ("a", size), (f"b{size}", size)))
    assert values(table.read(), "id", "size") == [
        ("a", 3),
        *((f"b{n}", n) for n in range(4)),
    ]
    obsolete = table.obsolete_folders()
    assert len(obsolete) == 3
    assert all(Path(folder).is_dir() for folder in obsolete)
    assert not any(
        folder in file for folder in obsolete for file in table.read().inputFiles()
    )


def test_folders_needed_for_replay_are_not_obsolete(spark, table):
    for label in ("first", "second", "third"):
        table.replace(make_unpartitioned_df(spark, ("a", 1)), label)
    (obsolete,) = table.obsolete_folders()
    assert "-first-" in obsolete


def test_stale_or_empty_version_hint_does_not_hide_writes(spark, table):
    for size in (1, 2):
        table.upsert(make_unpartitioned_df(spark, ("a", size)))
    for hint in ("1", ""):
        folders.write_text(spark, f"{table.path}/_manifests/newest", hint)
        assert content(table) == [("a", 2, None)]


def test_concurrent_write_takes_precedence_over_compaction(spark, table, monkeypatch):
    table.upsert(make_unpartitioned_df(spark, ("a", 1), ("b", 1)))
    table.upsert(make_unpartitioned_df(spark, ("a", 2)))

    def write_during_compaction(_, df):
        table.upsert(make_unpartitioned_df(spark, ("a", 3)))
        return df

    monkeypatch.setattr(FolderTable, "clustered", write_during_compaction)
    table.compact()
    assert len(table.live_folders()) == 2
    assert values(table.read(), "id", "size") == [("a", 3), ("b", 1)]


def test_rows_are_partitioned_by_day(spark, tmp_path):
    schema = {"utc_day": "date", "id": "string"}
    table = FolderTable(
        spark, str(tmp_path), Layout("days", schema, tuple(schema), by_day=True)
    )
    table.upsert(
        make_df(
            spark,
            schema,
            ({"utc_day": timestamp_at(s).date(), "id": "a"} for s in (0, 86400)),
        )
    )
    partitions = sorted(folder.name for folder in tmp_path.glob("*/utc_day=*"))
    assert partitions == ["utc_day=2025-11-10", "utc_day=2025-11-11"]


def make_daily_df(spark, day, **fields):
    return make_df(
        spark,
        DAILY_LAYOUT.schema,
        [{"utc_day": timestamp_at(86400 * day).date(), "id": "a"} | fields],
    )


def test_filesystem_calls_per_write_do_not_grow_with_table_history(
    spark, tmp_path, monkeypatch
):
    table = FolderTable(spark, str(tmp_path), DAILY_LAYOUT)
    df = make_daily_df(spark, 0, size=1).drop("colour")
    table.upsert(df)
    (first_write_dir,) = tmp_path.glob("write_id=*")
    resolve, fs_calls = folders.resolve, []
    monkeypatch.setattr(
        folders, "resolve", lambda *args: fs_calls.append(args) or resolve(*args)
    )

    def count_fs_calls(version):
        """Count an upsert's filesystem calls, faking each earlier write as a copy on a new day."""
        manifest = table.manifest()
        while manifest.version < version:
            name = f"write_id={manifest.version:010d}--copy"
            partition = f"/utc_day={timestamp_at(-86400 * manifest.version).date()}"
            shutil.copytree(
                next(first_write_dir.glob("utc_day=*")), f"{tmp_path}/{name}{partition}"
            )
            manifest = manifest.followed_by(
                manifest.parts | {partition: [name]}, {}, name[9:19]
            )
            manifest_path = tmp_path / "_manifests" / f"{manifest.version:010d}"
            manifest_path.write_text(json.dumps(vars(manifest)))
        table.note()
        fs_calls.clear()
        table.upsert(df, f"batch_{version}")
        return len(fs_calls)

    assert count_fs_calls(20) == count_fs_calls(1000)
    assert len(table.read(days=["2025-11-10"]).inputFiles()) == 3


def test_upserts_merges_and_compaction_skip_unaffected_partitions(
    spark, tmp_path, monkeypatch, capsys
):
    monkeypatch.setattr(tables, "WRITES_BETWEEN_COMPACTIONS", 2)
    table = FolderTable(spark, str(tmp_path), DAILY_LAYOUT)
    table.upsert(make_daily_df(spark, 0).union(make_daily_df(spark, 1, colour="red")))
    (old_file,) = tmp_path.glob("*/utc_day=2025-11-10/*.parquet")
    old_file.write_text("made-up damage, which any reader of this day would fail on")
    for size in range(3):
        table.upsert(make_daily_df(spark, 1, size=size).drop("colour"))
    assert len(table.live_folders()) == 3
    table.read(days=["2025-11-10"]).explain()
    assert "Exchange" not in capsys.readouterr().out

    table.compact()
    assert len(table.live_folders()) == 2
    assert str(old_file.parent) in table.live_folders()
    assert content(table, days=["2025-11-11"]) == [("a", 2, "red")]


def test_rejects_label_with_path_traversal(spark, table):
    with pytest.raises(ValueError, match="label"):
        table.append(make_unpartitioned_df(spark, ("a", 1)), "../elsewhere")
