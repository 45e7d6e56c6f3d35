"""Tests for replacing outputs and upserting into stored tables, including mid-run failures."""

from pathlib import Path

import pytest

from tallyframe.sources.revisions import RevisionLog
from tallyframe.sources.stored import StoredTable, StoredTotals
from tests.support import create_df, write_text


def publish_revision(revision_log, text):
    with revision_log.replacing() as revision_dir:
        write_text(Path(revision_dir) / "note", [text])
        if text == "unfinished":
            raise InterruptedError
    return revision_dir


def test_only_successful_run_replaces_output(spark, tmp_path):
    unrelated_file = write_text(tmp_path / "not ours", ["stays"])
    revision_log = RevisionLog(spark, str(tmp_path))
    with pytest.raises(FileNotFoundError):
        revision_log.current()
    first_dir = publish_revision(revision_log, "first")
    with pytest.raises(InterruptedError):
        publish_revision(revision_log, "unfinished")
    assert (revision_log.current(), revision_log.superseded()) == (first_dir, [])

    second_dir = publish_revision(revision_log, "second")
    assert revision_log.live() == {1: second_dir}
    commit_marker, *superseded_dirs = map(Path, revision_log.superseded())
    assert commit_marker == tmp_path / "_committed" / Path(first_dir).name
    assert [(path / "note").read_text() for path in superseded_dirs] == [
        "first\n",
        "unfinished\n",
    ]
    assert Path(unrelated_file).exists()


def test_upserts_compact_revisions_and_are_idempotent(spark, tmp_path):
    table = StoredTable(str(tmp_path), "key int, value int", ["key"], merge_every=2)
    expected = {}
    assert table.read(spark).collect() == []
    for revision in range(7):
        changes = {revision % 3: revision or None, 10 + revision: revision}
        expected |= changes
        for _ in range(2 if revision in (2, 3) else 1):
            table.upsert(create_df(spark, table.schema, changes.items()), revision)
        assert sorted(table.read(spark).collect()) == sorted(expected.items())
    assert sorted(table.revisions(spark).live()) == [3, 5, 6]


def test_failed_side_output_leaves_table_unchanged(spark, tmp_path):
    table = StoredTable(str(tmp_path), "id bigint", ["id"])
    table.upsert(spark.range(1), 0)
    with pytest.raises(Exception, match="broken"):
        table.upsert(
            spark.range(5), 1, extra=spark.range(1).filter("raise_error('broken')")
        )
    assert table.read(spark).collect() == [(0,)]


def test_totals_apply_each_revision_exactly_once(spark, tmp_path):
    totals = StoredTotals(str(tmp_path), "key int, n bigint", ["key"], merge_every=2)
    for revision in (0, 0, 1, 1, 2, 2):
        deltas = [(0, 10**revision), (revision + 1, 1)]
        totals.upsert(create_df(spark, totals.schema, deltas), revision)
    assert sorted(totals.read(spark).collect()) == [(0, 111), (1, 1), (2, 1), (3, 1)]
    with pytest.raises(ValueError, match="already past"):
        totals.upsert(create_df(spark, totals.schema, deltas), 0)
