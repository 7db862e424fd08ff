"""Equal strings share phrases wherever they stand, so likeness follows the shared part."""

import random

import numpy as np

from entitrail.llm import phrases


def text(rng, n):
    return "".join(rng.choice("abcdefgh éö") for _ in range(n))


def test_shared_phrases_do_not_depend_on_the_offset():
    rng = random.Random(1)
    common = text(rng, 4000)
    names = []
    for before in ("", "x", text(rng, 777)):
        n = np.frombuffer((before + common).encode("utf-32-le"), np.uint32).astype(np.uint64)
        for _ in range(3):
            n = phrases.parse(n)
        names.append(set(n.tolist()))
    assert len(names[0] & names[1] & names[2]) > 0.95 * len(names[0]) > 50


def test_likeness(spark):
    rng = random.Random(2)
    rows = []
    for i in range(30):
        a, b = text(rng, 3000), text(rng, 3000)
        rows += [(i, "same", a, a), (i, "other", a, b), (i, "half", a, a[:1500] + b[:1500]), (i, "edit", a, a[:900] + "!" + a[901:])]
    prints = phrases.fingerprints(spark.createDataFrame(rows, "i int, kind string, a string, b string"), ["kind", "a", "b"], "a", "fa")
    prints = phrases.fingerprints(prints, ["kind", "fa"], "b", "fb")
    like = {}
    for r in prints.select("kind", phrases.likeness("fa", "fb").alias("x")).collect():
        like.setdefault(r.kind, []).append(r.x)
    mean = {k: sum(v) / len(v) for k, v in like.items()}
    assert min(like["same"]) == 1 and max(like["other"]) < 0.1
    assert 0.2 < mean["half"] < 0.5 and mean["edit"] > 0.85


def test_odd_texts():
    odd = [None, "", "a", "ab", "a" * 5000, "ab" * 3000, "🙂" * 3, " \n"]
    prints = [phrases.sketch(t) for t in odd]
    assert prints[0] == prints[1] and len(set(prints)) == len(odd) - 1 and {len(p) for p in prints} == {4 * phrases.SKETCH}
