"""Versioned table store: commit markers, superseding attempts, refusal and migration."""

import os

import pytest

from entitrail import schemas
from entitrail.operators import history as HI
from entitrail.operators.checks import ConstraintError
from entitrail.sources import tables
from entitrail.sources.tables import TableStore, upsert
from tests.helpers import at, rows_of


def edges(spark, rows):
    return spark.createDataFrame(rows, schemas.EDGES)


def test_never_written_reads_empty_with_schema(spark, tmp_path):
    store = TableStore(spark, str(tmp_path))
    df = store.read("group_edges")
    assert df.count() == 0 and df.schema == schemas.EDGES


def test_newest_committed_attempt_wins_and_nothing_is_deleted(spark, tmp_path):
    store = TableStore(spark, str(tmp_path))
    store.write("group_edges", edges(spark, [("P", "C", "1%")]), "0000000001")
    store.write("group_edges", edges(spark, [("P", "C", "2%")]), "0000000001")  # redone
    assert rows_of(store.read("group_edges")) == [("P", "C", "2%")]
    assert len(os.listdir(tmp_path / "group_edges")) == 2
    store.write("group_edges", edges(spark, [("P", "D", None)]), "0000000002")
    assert rows_of(store.read("group_edges", before="0000000002")) == [("P", "C", "2%")]
    assert store.next_tag("group_edges") == "0000000003"


def test_unfinished_or_refused_write_is_never_read(spark, tmp_path):
    store = TableStore(spark, str(tmp_path))
    store.write("group_edges", edges(spark, [("P", "C", "1%")]), "0000000001")
    # A folder without a commit marker, as a write that died half-way leaves it.
    edges(spark, [("X", "Y", None)]).write.parquet(str(tmp_path / "group_edges" / "v=0000000002-0"))
    with pytest.raises(ConstraintError):
        store.write("group_edges", edges(spark, [("P", "C", "1%"), ("P", "C", "2%")]), "0000000003")
    assert rows_of(store.read("group_edges")) == [("P", "C", "1%")]


def test_seeded_table_and_upsert(spark, tmp_path):
    seed = tmp_path / "seed"
    spark.createDataFrame([("enheter", at("2026-08-20 00:00:00"), 5)], schemas.CURSOR).write.parquet(str(seed))
    store = TableStore(spark, str(tmp_path / "t"), seed={"load_cursor": str(seed)})
    assert rows_of(store.read("load_cursor"), "last_id") == [(5,)]
    cur = store.read("load_cursor")
    new = spark.createDataFrame([("enheter", at("2026-09-01 00:00:00"), 9), ("konsern", None, None)], schemas.CURSOR)
    assert rows_of(upsert(cur, new, ["source"]), "source", "last_id") == [("enheter", 9), ("konsern", None)]


def version(n, name, start, end=None):
    return (n, "800000001", name, *[None] * 7, start, end, end is None)


def staged(spark, name):
    return spark.createDataFrame([("800000001", name, *[None] * 10, T0, False, None)], schemas.STAGING)


T0, T1, T2 = at("2026-01-01 00:00:00"), at("2026-02-01 00:00:00"), at("2026-03-01 00:00:00")


def test_history_changes_lie_over_the_seed(spark, tmp_path):
    seed = tmp_path / "seed"
    spark.createDataFrame([version(1, "a", T0, T1), version(2, "b", T1)], schemas.HISTORY).write.parquet(str(seed))
    store = TableStore(spark, str(tmp_path / "t"), seed={"entity_history": str(seed)})
    history = store.read("entity_history")
    full = rows_of(HI.merge(history, staged(spark, "c"), T2))
    assert rows_of(store.upsert("entity_history", HI.merge_rows(history, staged(spark, "c"), T2), "0000000001")) == full
    # A second merge changes nothing, and the first one's changes still count.
    again = HI.merge_rows(store.read("entity_history"), staged(spark, "c"), T2)
    assert again.isEmpty() and rows_of(store.upsert("entity_history", again, "0000000002")) == full
    # After a whole write nothing earlier counts.
    store.write("entity_history", spark.createDataFrame([], schemas.HISTORY), "0000000003")
    assert store.read("entity_history").count() == 0
    assert rows_of(store.read("entity_history", before="0000000003")) == full


def test_tables_are_written_whole_now_and_then(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(tables, "WHOLE_EVERY", 3)
    store = TableStore(spark, str(tmp_path))
    for n in range(1, 8):
        changes = HI.merge_rows(store.read("entity_history"), staged(spark, str(n)), at(f"2026-01-0{n} 00:00:00"))
        store.upsert("entity_history", changes, f"{n:010d}")
        assert rows_of(store.read("entity_history"), "name", "is_current") == [(str(i), i == n) for i in range(1, n + 1)]
    assert len(list(tmp_path.glob("entity_history/*/_CHANGES"))) == 5
    assert store.read("entity_history", before="0000000004").count() == 3


def test_redone_changes_replace_their_own(spark, tmp_path):
    store = TableStore(spark, str(tmp_path))
    store.write("group_edges", edges(spark, [("P", "C", "1%"), ("P", "D", "1%")]), "0000000001")
    store.upsert("group_edges", edges(spark, [("P", "C", "2%"), ("P", "E", "2%")]), "0000000002")
    store.upsert("group_edges", edges(spark, [("P", "C", None)]), "0000000002")
    assert rows_of(store.upsert("group_edges", edges(spark, [("P", "D", "3%")]), "0000000003")) == [("P", "C", None), ("P", "D", "3%")]
    with pytest.raises(ConstraintError):
        store.upsert("group_edges", edges(spark, [("P", "C", "1%"), ("P", "C", "2%")]), "0000000004")
