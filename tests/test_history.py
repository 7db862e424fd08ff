"""Type 2 history: change detection, merge laws, point-in-time view and integrity.

All company numbers and values here are made up for the tests.
"""


import pytest
from pyspark.sql import functions as F

from entitrail import schemas
from entitrail.operators import history as HI
from entitrail.sources.tables import add_columns
from tests.helpers import at, rows_of, ts

T0, T1, RUN, RUN2 = at("2026-01-01 00:00:00"), at("2026-05-01 00:00:00"), at("2026-08-21 00:00:00"), at("2026-09-01 00:00:00")


def hist(spark, rows):
    return spark.createDataFrame(rows, schemas.HISTORY)


def stg(spark, rows):
    full = [(e, n, "AS", "68.2", "desc", addr, "0150", "OSLO", "0301", b, None, None, T1, dele, None)
            for e, n, addr, b, dele in rows]
    return spark.createDataFrame(full, schemas.STAGING)


@pytest.fixture(scope="module")
def history(spark):
    return hist(spark, [
        (10, "800000001", "Same", "AS", "68.2", None, "0150", "OSLO", None, None, T0, None, True),
        (11, "800000002", "Old", "AS", "68.2", "", "0150", "OSLO", False, None, T0, T1, False),
        (12, "800000002", "Mid", "AS", "68.2", "", "0150", "OSLO", False, None, T1, None, True),
        (13, "800000003", "Gone", "AS", "68.2", "", "0150", "OSLO", False, None, T0, None, True),
        (14, "800000004", "Away", "AS", "68.2", "", "0150", "OSLO", False, None, T0, None, True),
        (15, "800000005", "Closed", "AS", "68.2", "", "0150", "OSLO", False, None, T0, T1, False),
    ])


@pytest.fixture(scope="module")
def staging(spark):
    return stg(spark, [
        ("800000001", "Same", "", False, False),      # NULL address and flag fold: unchanged
        ("800000002", "New name", "", False, False),  # changed
        ("800000003", None, None, None, True),        # deleted
        ("800000005", "Closed", "", False, False),    # revived with equal values
        ("800000006", "Fresh", None, None, False),    # new
        ("800000007", "Never", None, None, None),     # unknown deletion state: no version
    ])


def test_change_detect_folds_nulls(history, staging):
    got = rows_of(HI.change_detect(history, staging), "version_id", "changed_columns")
    assert got == [(12, ["name"])]


def test_merge_rules(history, staging):
    merged = HI.merge(history, staging, RUN)
    by_entity = {}
    for r in merged.collect():
        by_entity.setdefault(r["entity_id"], []).append(r)
    assert len(by_entity["800000001"]) == 1 and by_entity["800000001"][0]["is_current"]
    two = sorted(by_entity["800000002"], key=lambda r: r["valid_from"])
    assert [r["name"] for r in two] == ["Old", "Mid", "New name"]
    assert two[1]["valid_to"] == ts("2026-08-21 00:00:00") and two[2]["valid_from"] == two[1]["valid_to"]
    assert not any(r["is_current"] for r in by_entity["800000003"])
    assert by_entity["800000004"][0]["is_current"]  # absent from staging: kept open
    assert [r["is_current"] for r in sorted(by_entity["800000005"], key=lambda r: r["valid_from"])] == [False, True]
    fresh = by_entity["800000006"][0]
    assert fresh["address"] is None and fresh["is_current"] and fresh["valid_to"] is None
    assert "800000007" not in by_entity
    ids = [r["version_id"] for r in merged.collect()]
    assert len(ids) == len(set(ids)) and min(i for i in ids if i not in range(10, 16)) > 15


def test_merge_is_idempotent(spark, history, staging, tmp_path):
    once = HI.merge(history, staging, RUN)
    once.write.parquet(str(tmp_path / "h1"))
    once = spark.read.schema(schemas.HISTORY).parquet(str(tmp_path / "h1"))
    again = HI.merge(once, staging, RUN2)
    assert rows_of(once) == rows_of(again)


def test_as_of_and_counts(history):
    got = rows_of(HI.as_of(history, at("2026-03-01 00:00:00")), "version_id")
    assert got == [(10,), (11,), (13,), (14,), (15,)]
    c = HI.counts(history).first()
    assert (c["total_rows"], c["current_rows"], c["entities"]) == (6, 4, 5)


def test_integrity_issues(spark):
    h = hist(spark, [
        (1, "800000001", "a", None, None, None, None, None, None, None, T0, None, True),
        (2, "800000001", "b", None, None, None, None, None, None, None, T1, None, True),
        (3, "800000002", "a", None, None, None, None, None, None, None, T0, T1, True),
        (4, "800000003", "a", None, None, None, None, None, None, None, T1, T1, False),
        (5, "800000004", "a", None, None, None, None, None, None, None, T0, T1, False),
        (6, "800000004", "b", None, None, None, None, None, None, None, T1, None, True),
    ])
    got = rows_of(HI.integrity(h))
    assert got == [
        ("800000001", "multiple_open", 2),
        ("800000001", "overlap", 2),
        ("800000002", "flag_mismatch", 1),
        ("800000003", "empty_interval", 1),
    ]


def test_attribute_change_counts_skips_gaps(spark):
    T2 = at("2026-06-01 00:00:00")
    h = hist(spark, [
        (1, "800000001", "a", None, None, None, None, None, None, None, T0, T1, False),
        (2, "800000001", "b", None, None, "", None, None, False, None, T1, T2, False),
        (3, "800000001", "c", None, None, None, None, None, True, None, at("2026-07-01 00:00:00"), None, True),
    ])
    got = dict(rows_of(HI.attribute_change_counts(h)))
    assert got["name"] == 1 and got["address"] == 0 and got["bankrupt"] == 0 and len(got) == 8


def test_add_columns_defaults_only_missing(spark, staging):
    old = staging.drop("is_deleted", "deleted_on")
    up = add_columns(old, schemas.STAGING, schemas.STAGING_DELETION_DEFAULTS)
    assert up.columns == [f.name for f in schemas.STAGING.fields]
    assert {r["is_deleted"] for r in up.collect()} == {False}
    same = add_columns(staging, schemas.STAGING, schemas.STAGING_DELETION_DEFAULTS)
    assert rows_of(same.where(F.col("entity_id") == "800000007"), "is_deleted") == [(None,)]


def test_store_refuses_duplicate_keys(spark, staging, tmp_path):
    from entitrail.operators.checks import ConstraintError
    from entitrail.sources.tables import TableStore

    store = TableStore(spark, str(tmp_path / "store"))
    with pytest.raises(ConstraintError):
        store.write("entity_staging", staging.unionByName(staging))
    assert store.read("entity_staging").count() == 0  # nothing was written
    assert store.write("entity_staging", staging).count() == staging.count()
