from pathlib import Path

import pytest

from tests.support import to_multiset
from tiffin.errors import ConcurrentWriteError, DataQualityError
from tiffin.operators import joins
from tiffin.operators.constraints import require_none
from tiffin.operators.merge import upsert
from tiffin.storage.cursors import CursorStore
from tiffin.storage.files import Journal
from tiffin.storage.scratch import new_scratch_path
from tiffin.storage.table import Table


@pytest.fixture
def table(spark, tmp_path):
    return Table(spark, str(tmp_path / "table"), period="make_date(2023, k, 1)")


@pytest.fixture
def rows(spark):
    return lambda *values: spark.createDataFrame(
        list(values), "k int, v string, rule string"
    )


def overwrite(existing, batch):
    return upsert(existing, batch, ["k"]).drop("merge_action")


def test_append_splits_valid_pending_and_quarantined_rows(table, rows):
    snapshot = table.append(
        rows(
            (1, "a", None), (2, "b", "unknown_thing"), (3, "c", "bad"), (3, "c", "bad")
        )
    )
    assert to_multiset(snapshot.rows()) == to_multiset([(1, "a")])
    assert to_multiset(snapshot.pending()) == to_multiset([(2, "b", "unknown_thing")])
    assert to_multiset(snapshot.quarantined()) == to_multiset([(3, "c", "bad")])


def test_replace_writes_only_changes_and_keeps_old_versions_readable(table, rows):
    first = table.append(
        rows((1, None, None), (2, "b", None), (3, "c", None), (4, "d", None))
    )
    second = table.replace(first.where("k < 4"), rows((1, None, None), (2, "B", None)))
    assert to_multiset(table.read()) == to_multiset([(1, None), (2, "B"), (4, "d")])
    assert to_multiset(second.changes_since(1).drop("batch")) == to_multiset(
        [(2, "b", -1), (3, "c", -1), (2, "B", 1)]
    )
    assert first.rows().count() == table.snapshot(1).rows().count() == 4
    assert {path.name for path in Path(table.path).glob("batch=2-*/*/period=*")} == {
        "period=2023-02-01",
        "period=2023-03-01",
    }


@pytest.mark.parametrize("broadcast_keys", [0, joins.MAX_BROADCAST_KEYS])
def test_merging_repeated_or_empty_batch_is_noop(
    table, rows, monkeypatch, broadcast_keys
):
    monkeypatch.setattr(joins, "MAX_BROADCAST_KEYS", broadcast_keys)
    table.merge(rows((1, "a", None), (2, "b", None), (2, "x", "bad")), ["k"], overwrite)
    batch = rows((2, "B", None), (None, "y", "bad"))
    for incoming_df in (batch, batch, rows()):
        assert table.merge(incoming_df, ["k"], overwrite).version == 2
    assert to_multiset(table.snapshot().all_rows()) == to_multiset(
        [(1, "a", None), (2, "B", None), (2, "x", "bad"), (None, "y", "bad")]
    )


def test_failed_or_rejected_write_is_not_visible(table, rows):
    snapshot = table.append(rows((1, "a", None)))
    with pytest.raises(Exception, match="lost"):
        table.append(
            rows((2, "b", None), (3, "c", None)).where(
                "assert_true(k < 3, 'lost') IS NULL"
            )
        )
    with pytest.raises(DataQualityError):
        table.replace(
            snapshot,
            rows((4, "d", None)),
            lambda after: require_none(after.where("k = 4"), "refused"),
        )
    with pytest.raises(ValueError, match="differ"):
        table.append(rows().drop("v"))
    assert table.snapshot().version == 1 and to_multiset(table.read()) == to_multiset(
        [(1, "a")]
    )
    assert not list(Path(table.path).glob("batch=2-*/**/*.parquet"))


def test_writer_auto_compacts_small_batches(table, rows, monkeypatch):
    monkeypatch.setattr("tiffin.storage.table.FOLD_AT_BATCHES", 3)
    for value in "abcde":
        snapshot = table.merge(
            rows((1, value, None), (ord(value) - 90, value, None)), ["k"], overwrite
        )
        assert len(snapshot.batches) <= 3
    assert to_multiset(snapshot.rows()) == to_multiset(
        [(1, "e"), *zip(range(7, 12), "abcde")]
    )


def test_compaction_preserves_rows_and_change_feed(table, rows):
    table.replace(
        table.append(rows((1, "a", None))), rows((1, "b", None), (2, "x", "bad"))
    )
    compacted = table.compact()
    assert len(compacted.batches) == 1 and compacted.changes_since(2).isEmpty()
    assert to_multiset(compacted.changes_since(1).drop("batch")) == to_multiset(
        [(1, "a", -1), (1, "b", 1)]
    )
    after = table.replace(compacted.where("k = 1"), rows((1, "a", None)))
    assert to_multiset(after.all_rows()) == to_multiset(
        [(1, "a", None), (2, "x", "bad")]
    )


def test_compaction_skips_large_first_batch(spark, tmp_path, rows):
    table = Table(spark, str(tmp_path))
    (first_batch,) = table.append(
        spark.range(5000).selectExpr("int(id) AS k", "md5(string(id)) AS v")
    ).batches
    for values in ("ab", "cd"):
        for value in values:
            table.merge(
                rows((1, value, None), (-1, value, None), (-2, "x", "bad")),
                ["k"],
                overwrite,
            )
        before = to_multiset(table.snapshot().all_rows())
        compacted = table.compact()
        assert len(compacted.batches) == 2 and first_batch in compacted.batches
        assert to_multiset(compacted.all_rows()) == before and before.total() == 5002


def test_missing_table_raises_and_empty_table_keeps_schema(table, rows):
    with pytest.raises(FileNotFoundError):
        table.read()
    assert table.append(rows()).rows().dtypes == [("k", "int"), ("v", "string")]


def test_journal_finds_latest_entry_and_rejects_concurrent_write(spark, tmp_path):
    journal = Journal(spark, str(tmp_path))
    for number in range(1, 11):
        assert journal.last_number() == number - 1
        journal.write(number, {"n": number})
    with pytest.raises(ConcurrentWriteError):
        journal.write(10, {})
    assert journal.read(10) == {"n": 10}


def test_empty_batch_does_not_update_cursor(spark, tmp_path):
    cursors = CursorStore(spark, str(tmp_path))
    cursors.store("job", {"last_id": 7})
    cursors.store("job", {"last_id": None})
    assert cursors.read("job") == {"last_id": "7"} and cursors.read("other") == {}


def test_scratch_path_is_under_checkpoint_dir(spark):
    assert new_scratch_path(spark, "work").startswith(
        spark.conf.get("spark.checkpoint.dir")
    )
