"""Reading a large backlog, and input that must not get lost on the way."""

import json

import pytest
from pyspark.sql import functions as F

from entitrail import schemas
from entitrail.operators import feed as FD
from entitrail.operators.checks import refuse_violations
from entitrail.operators.trees import flatten_trees
from entitrail.sources.landed import feed_updates
from entitrail.sources.tables import TableStore, read_stored
from tests.helpers import landed, rows_of


def test_every_update_of_a_large_backlog_is_in_a_run(spark):
    """Several megabytes in many partitions, which Spark may merge anew whenever it reads them."""
    n = 60_001
    updates = spark.range(n, numPartitions=9).select(
        (n - F.col("id")).alias("update_id"), F.sha2(F.col("id").cast("string"), 512).alias("entity_id")
    )
    runs = sorted(tuple(r) for r in FD.backlog_batches(updates).collect())
    assert runs == [(i + 1, 200 * i + 1, min(n, 200 * i + 200), *[min(n, 200 * i + 200) - 200 * i] * 2) for i in range(301)]


def test_cursor_table_may_have_many_sources(spark):
    rows = spark.range(1001).selectExpr("cast(id as string) as source", "current_timestamp() as saved_at", "id as last_id")
    refuse_violations(rows, "load_cursor")
    with pytest.raises(RuntimeError):
        refuse_violations(rows.union(rows.limit(1)), "load_cursor")


def test_staging_of_the_old_layout(spark, tmp_path):
    """Files from before the deletion columns existed read as not deleted."""
    old = [f.name for f in schemas.STAGING.fields if f.name not in schemas.STAGING_DELETION_DEFAULTS]
    row = spark.createDataFrame([("1", "A")], "entity_id string, name string")
    row.select(*(F.col(c) if c in row.columns else F.lit(None).cast(schemas.STAGING[c].dataType).alias(c) for c in old)).write.parquet(
        f"{tmp_path}/entity_staging.parquet"
    )
    store = TableStore(spark, f"{tmp_path}/tables", {"entity_staging": f"{tmp_path}/entity_staging.parquet"})
    for df in (read_stored(spark, str(tmp_path), "entity_staging"), store.read("entity_staging")):
        assert df.columns == [f.name for f in schemas.STAGING.fields]
        assert rows_of(df, "entity_id", "name", "is_deleted", "deleted_on") == [("1", "A", False, None)]


def test_update_id_given_as_text(spark):
    items = [{"oppdateringsid": "7", "organisasjonsnummer": "1"}, {"oppdateringsid": 8, "organisasjonsnummer": "2"}]
    page = lambda items: landed(spark, [("1", 200, json.dumps({"_embedded": {"oppdaterteEnheter": items}}), "2026-09-01 00:00:00")])
    assert rows_of(feed_updates(page(items)), "update_id", "entity_id") == [(7, "1"), (8, "2")]
    with pytest.raises(Exception, match="feed element without"):
        feed_updates(page([*items, {"oppdateringsid": "x", "organisasjonsnummer": "3"}])).collect()


def test_deep_trees_are_read(spark):
    def tree(depth):
        body = '{"organisasjonsnummer": "0"}'
        for i in range(1, depth):
            body = body[:-1] + f', "parentOrganisasjonsnummer": "{i}"}}'
            body = f'{{"organisasjonsnummer": "{i}", "children": [{body}]}}'
        return spark.createDataFrame([("d", body)], "doc string, body string")

    assert flatten_trees(tree(12), ["doc"]).count() == 11
    assert flatten_trees(tree(600), ["doc"]).count() == 599
