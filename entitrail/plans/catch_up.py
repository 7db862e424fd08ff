"""Catching up on many days of landed data: one uncapped sync per day, each seeing only what had landed.

What each run reads is known beforehand: the updates that were new to it and
the answers received by then.  One pass over the landed tables finds both for
all runs, so a run only applies its own rows.
"""

from __future__ import annotations

import datetime as dt
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from entitrail.operators import entities as EN
from entitrail.operators import feed as FD
from entitrail.operators import history as HI
from entitrail.plans.sync import sync_entities
from entitrail.session import written
from entitrail.sources.landed import entity_documents, latest_per_key
from entitrail.sources.tables import TableStore

DAY = dt.timedelta(days=1)
#: Version ids set aside for each run: more than a merge in 100,000 partitions can use.
RUN_IDS = 1 << 50


def _seen_by(received_at: str, first_ts: dt.datetime, first_run: int) -> Column:
    """Number of the first run, from ``first_run`` on, that sees a row received then."""
    late = F.unix_micros(received_at) - F.unix_micros(F.lit(first_ts).cast("timestamp"))
    return F.greatest(F.ceil(late / (DAY // dt.timedelta(microseconds=1))), F.lit(first_run)).cast("int")


def new_updates(elements: DataFrame, first_ts: dt.datetime, first_run: int, runs: int) -> DataFrame:
    """Every update with the run that is the first to see it, as its latest copy then reads."""
    seen = elements.withColumn("run", _seen_by("received_at", first_ts, first_run)).where(F.col("run") < runs)
    latest = F.max(F.struct("received_at", "request_key", "entity_id")).alias("l")
    first = seen.groupBy("update_id", "run").agg(latest).groupBy("update_id").agg(F.min(F.struct("run", "l")).alias("f"))
    return first.select("update_id", "f.run", "f.l.entity_id")


def marks_before(updates: DataFrame, mark: int, first_run: int, runs: int) -> list[int]:
    """The feed's mark before each run and after the last; brings one row per run to the driver."""
    tops = dict(updates.groupBy("run").agg(F.max("update_id")).collect())
    marks = [mark]
    for n in range(first_run, runs):
        marks.append(max(marks[-1], tops.get(n, marks[-1])))
    return marks


def lookups_by_run(keys: DataFrame, responses: DataFrame, first_ts: dt.datetime, first_run: int, runs: int) -> DataFrame:
    """The lookup each run makes of its keys (``run``, ``entity_id``): the latest answer received by then."""
    seen = responses.withColumn("run", _seen_by("received_at", first_ts, first_run)).where(F.col("run") < runs)
    wanted = seen.join(keys.select(F.col("entity_id").alias("request_key")).distinct(), "request_key", "left_semi")
    by_run = latest_per_key(wanted.withColumn("at", F.struct("request_key", "run")), key="at")
    later = F.lead("since").over(Window.partitionBy("key").orderBy("since"))
    answers = entity_documents(
        by_run.select(F.col("at.request_key").alias("key"), F.col("at.run").alias("since"), "status", "received_at", "body")
        .withColumn("until", F.coalesce(later, F.lit(runs)))
    )
    held = (F.col("entity_id") == F.col("key")) & (F.col("since") <= F.col("run")) & (F.col("run") < F.col("until"))
    return EN.judged(keys.join(answers, held, "left"))


def catch_up_daily(
    store: TableStore, elements: DataFrame, responses: DataFrame, first_ts: dt.datetime, runs: int
) -> DataFrame:
    """The history after ``runs`` daily syncs from ``first_ts``.

    Run n writes its tables under tag n, the cursor last.  Runs whose cursor
    exists have completed, so calling this again on the same store after a stop
    resumes at the first unfinished run, from the state the runs before it left.
    """
    done = set(store.versions("load_cursor"))
    n = next((n for n in range(runs) if _tag(n) not in done), runs)
    cursor = store.read("load_cursor", before=_tag(n))
    mark, _ = FD.cursor_mark(cursor)
    while mark is None and n < runs:  # what the first page holds depends on update times
        run = sync_entities(
            store, elements, responses, first_ts + n * DAY, page_size=None, quarantine=True, tag=_tag(n), before=_tag(n)
        )
        # Without a mark there may be nothing to save; the run is done all the same.
        cursor, n = run.cursor, n + 1
        mark, _ = FD.cursor_mark(cursor)
    if n < runs:
        _apply_runs(store, elements, responses, first_ts, n, runs, mark)
    return store.read("entity_history")


def _tag(n: int) -> str:
    return f"{n:010d}"


def _apply_runs(store, elements, responses, first_ts, first_run, runs, mark) -> None:
    updates = written(new_updates(elements, first_ts, first_run, runs), "catch-up-updates")
    marks = marks_before(updates, mark, first_run, runs)
    before = F.element_at(F.array(*[F.lit(m) for m in marks]), F.col("run") - first_run + 1)
    keys = updates.where(F.col("update_id") > before).select("run", "entity_id").distinct()
    lookups = written(lookups_by_run(keys, responses, first_ts, first_run, runs), "catch-up-lookups")
    run_ts = F.lit(first_ts).cast("timestamp") + F.make_dt_interval(days=F.col("run"))
    rows = EN.staging_rows(lookups, run_ts, by=["run"])
    rows = written(rows.repartitionByRange("run", "entity_id"), "catch-up-rows")
    unusable = lookups.where(~F.col("usable")).select(
        "run", "entity_id", "status", "received_at", run_ts.alias("run_ts"), "reason"
    )
    unusable = written(unusable.repartitionByRange("run", "entity_id"), "catch-up-unusable")

    def save_cursor(n: int) -> None:
        moved = FD.set_mark(store.read("load_cursor", _tag(n)), first_ts + n * DAY, marks[n - first_run + 1])
        store.write("load_cursor", moved, _tag(n))

    # A run's cursor is saved while the next run works.  After a stop in between, that run is
    # redone from the state before it, and its tables replace those already written.
    history = store.read("entity_history", _tag(first_run))
    # Counted from the state before all runs, so that a resumed replay gives the same ids.
    first_id = HI.next_version_id(store.read("entity_history", _tag(0)))
    with ThreadPoolExecutor(3) as side:
        saved = None
        for n in range(first_run, runs):
            tag = _tag(n)
            changed = rows.where(F.col("run") == n).drop("run")
            failed = side.submit(store.write, "quarantine", unusable.where(F.col("run") == n).drop("run"), tag)
            staged = side.submit(store.upsert, "entity_staging", changed, tag)
            # The first run settles what staging and history disagreed on before; later ones only their own rows.
            merged = staged.result() if n == first_run else changed
            history = store.upsert("entity_history", HI.merge_rows(history, merged, first_ts + n * DAY, first_id + n * RUN_IDS), tag)
            staged.result()
            for written_before in filter(None, (failed, saved)):
                written_before.result()
            saved = side.submit(save_cursor, n)
        saved.result()
