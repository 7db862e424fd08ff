"""Quality rules: measurements by hand, policies and ablations from the ledger alone."""

import re
from collections import Counter

from entitrail.llm import quality_rules as Q

GOOD = " ".join(f"word{i} and" for i in range(40))
ROWS = [
    (1, GOOD),
    (2, "spam ham eggs " * 30),
    (3, None),
    (4, ""),
    (5, "\x1f   é\n\n é\t"),
    (6, " ".join(f"a{i}#$" for i in range(60))),
    (7, "\n".join([" ".join(f"x{i}" for i in range(30))] * 3)),
    (7, "one line\n \n \none line\nanother <b>line</b>"),
    (None, GOOD.upper()),
]


def measured_by_hand(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
    windows = [tuple(words[i : i + 3]) for i in range(len(words) - 2)]
    often = Counter(windows)
    repeated = {j for i, w in enumerate(windows) if often[w] > 1 for j in (i, i + 1, i + 2)}
    lines = [x for x in (text or "").split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
    return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")), len(lines) - len(set(lines)), len(repeated)


def test_measurements(spark):
    docs = spark.createDataFrame([(i, t, "x") for i, t in ROWS], "doc_id long, text string, failed string")
    got = Q.rule_ledger(docs).select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
    assert sorted(map(tuple, got.collect()), key=str) == sorted([(i, *measured_by_hand(t)) for i, t in ROWS], key=str)


def test_policy_and_ablation(spark):
    docs = spark.createDataFrame(ROWS, "doc_id long, text string")
    ledger = Q.rule_ledger(docs)
    assert [r.doc_id for r in ledger.where(Q.passes("web-1")).collect()] == [1]
    for policy, rules in Q.POLICIES.items():
        failed = [r.failed & Q.policy_mask(policy) for r in ledger.collect()]
        got = {r.rule: (r.failing, r.alone) for r in Q.ablation(ledger, policy).collect()}
        for rule in rules:
            bit = 1 << list(Q.RULES).index(rule)
            assert got.get(rule, (0, 0)) == (sum(f & bit > 0 for f in failed), sum(f == bit for f in failed))


def test_kept_rows_are_unchanged(spark):
    docs = spark.createDataFrame([(i, t, "x") for i, t in ROWS], "doc_id long, text string, row string")
    assert [tuple(r) for r in Q.keep_good(docs).collect()] == [(1, GOOD, "x")]
    assert Q.keep_good(docs.limit(0)).collect() == []
