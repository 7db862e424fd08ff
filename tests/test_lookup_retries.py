"""Retries of failed lookups, against a plain replay.  All lookups are made up."""

import datetime as dt
import random

import pytest

from entitrail.sources.tables import TableStore
from entitrail.streaming import lookup_retries as LR
from tests.helpers import landed, rows_of, ts

HOUR = dt.timedelta(hours=1)


def replay(rows):
    by_key = {}
    for key, status, _, when in rows:
        answers = by_key.setdefault(key, {})
        answers[ts(when)] = answers.get(ts(when), False) or status != 500
    end = max(t for answers in by_key.values() for t in answers)
    due = []
    for key, answers in by_key.items():
        times, attempts = sorted(answers), 0
        for t, after in zip(times, [*times[1:], None]):
            attempts = 0 if answers[t] else attempts + 1
            if attempts and t + HOUR <= end and (after is None or after > t + HOUR):
                due.append((key, t, t + HOUR, attempts))
    return sorted(due)


@pytest.mark.parametrize("stop", [False, True])
def test_stream_equals_a_replay_even_after_a_stop(spark, tmp_path, monkeypatch, stop):
    rng = random.Random(6)
    start = dt.datetime(2026, 9, 1)
    rows = sorted(
        ((f"c{rng.randint(0, 8)}", rng.choice([404, 410, 500, 500, 500]), None, str(start + rng.randint(0, 60) * HOUR / 2))
         for _ in range(130)),
        key=lambda r: r[3],
    )
    # Ends an hour after a failure, whose retry is due at the very last arrival.
    rows += [("last", 500, None, str(start + 31 * HOUR)), ("end", 404, None, str(start + 32 * HOUR))]
    landing, times = str(tmp_path / "landing"), sorted({r[3] for r in rows})
    store = TableStore(spark, str(tmp_path / "tables"))

    def run():
        return LR.retry_stream(spark, landing, store, str(tmp_path / "checkpoint"))

    cuts = [0, len(times) // 3, 2 * len(times) // 3, len(times)]
    for n, (a, b) in enumerate(zip(cuts, cuts[1:])):
        landed(spark, [r for r in rows if r[3] in times[a:b]]).coalesce(1).write.mode("append").parquet(landing)
        if stop and n == 1:
            write = store.write

            def write_and_stop(*args):
                write(*args)
                raise RuntimeError("stopped before the batch was committed")

            monkeypatch.setattr(store, "write", write_and_stop)
            with pytest.raises(Exception, match="stopped before"):
                run()
            monkeypatch.setattr(store, "write", write)
        got = run()
    want = replay(rows)
    assert len(want) > 10 and ("last", start + 31 * HOUR, start + 32 * HOUR, 1) in want
    assert rows_of(got) == want
