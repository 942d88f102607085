"""Test that writes to published tables are atomic and idempotent."""

from pathlib import Path

import pytest

from spendloom.sources import store
from tests.builders import make_df, crash_before_publish
from tests.compare import assert_same_rows

SCHEMA = "id bigint, value string"


@pytest.fixture
def rows(spark):
    return lambda *pairs: make_df(spark, pairs, SCHEMA)


def test_missing_table_raises_or_reads_as_empty(workspace):
    table = workspace.table("absent", schema=SCHEMA)
    assert table.read_or_empty().collect() == []
    with pytest.raises(FileNotFoundError, match="absent"):
        table.read()


def test_replace_keeps_earlier_versions_readable(workspace, rows):
    table = workspace.table("t")
    table.replace(rows((1, "old"), (2, "stale")), "first")
    table.replace(rows((1, "new")))
    reopened = workspace.table("t")
    assert_same_rows(reopened.read(), [(1, "new")])
    assert_same_rows(reopened.read("first"), [(1, "old"), (2, "stale")])


def test_append_is_idempotent_per_commit_label(workspace, rows):
    table = workspace.table("t")
    for label in ("a", "b", "a"):
        table.append(rows((1, label)), label)
    assert_same_rows(table.read(), [(1, "a"), (1, "b")])
    with pytest.raises(ValueError, match="label"):
        table.append(rows(), "../outside")


def test_upsert_replaces_all_rows_with_matching_key(workspace, rows):
    table = workspace.table("t", key=["id"])
    table.upsert(rows((1, "a"), (1, "b"), (2, "c")), "first")
    table.upsert(rows((1, "d"), (3, "e")), "second")
    table.upsert(rows((3, "f"), (3, "g")), "third")
    expected = [
        (1, "d", "second"),
        (2, "c", "first"),
        (3, "f", "third"),
        (3, "g", "third"),
    ]
    assert_same_rows(table.read(label_column="label"), expected)


def test_pending_upserts_are_compacted_into_snapshot(workspace, rows, monkeypatch):
    monkeypatch.setattr(store, "MAX_PENDING_UPSERTS", 2)
    table = workspace.table("t", key=["id"])
    for load_id in [0, 1, 2, 3, 0]:
        table.upsert(rows((load_id, "own"), (9, str(load_id))), f"load-{load_id}")
    scanned_commit_types = {
        Path(file).parent.name.split("-")[1] for file in table.read().inputFiles()
    }
    assert scanned_commit_types == {"compact", "upsert"}
    assert [commit.label for commit in table.commits()] == [
        f"load-{n}" for n in range(4)
    ]
    assert_same_rows(
        table.read(), [(load_id, "own") for load_id in range(4)] + [(9, "3")]
    )


def test_compaction_is_deferred_for_small_upserts_to_large_table(
    workspace, rows, monkeypatch
):
    monkeypatch.setattr(store, "MAX_PENDING_UPSERTS", 2)
    table = workspace.table("t", key=["id"])
    compaction_counts = []
    table.replace(rows(*((row_id, str(row_id**3)) for row_id in range(20_000))))
    for row_id in range(5):
        table.upsert(rows((row_id, "new")))
        compaction_counts.append(len(list(Path(table.path).glob("*-compact-*"))))
    assert compaction_counts == [0, 0, 0, 0, 1]


def test_reader_sees_commits_from_other_table_instances(workspace, rows):
    reader = workspace.table("t")
    for count in (1, 2, 3):
        workspace.table("t").append(rows((count, "new")))
        assert len(reader.commits()) == count


def test_interrupted_write_leaves_table_unchanged(workspace, rows):
    table = workspace.table("t", key=["id"])
    table.replace(rows((1, "old")))
    with crash_before_publish("load"):
        table.upsert(rows((1, "new")), "load")
    assert_same_rows(table.read(), [(1, "old")])
    table.upsert(rows((1, "new")), "load")
    assert_same_rows(table.read(), [(1, "new")])


@pytest.mark.parametrize("file_format", ["csv", "json", "parquet"])
def test_special_characters_round_trip(workspace, rows, file_format):
    texts = [
        "a,b",
        'say "hi"',
        "two\nlines",
        "back\\slash\\",
        " padded ",
        "茶 é",
        "#",
        None,
    ]
    texts += ["two\r\nlines", "two\rlines"]
    table = workspace.table("t", file_format, schema=SCHEMA)
    table.replace(rows(*enumerate(texts)))
    assert_same_rows(table.read(), enumerate(texts))
