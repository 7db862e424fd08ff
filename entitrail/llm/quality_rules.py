"""Quality rules as a ledger of bits: measure once, decide later.

Every document is measured once.  The ledger keeps the measurements and one
bit per failed rule.  A policy is a set of rules, so judging a document, or
asking what a policy would drop without one of its rules, only takes bitwise
operations on the ledger.  New policies never read the texts again.
"""

from __future__ import annotations

from collections import Counter
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from entitrail.llm.rows import with_derived

#: Rule name: the condition on the measurements under which a document fails it.
#: A rule's bit is its position here; add new rules at the end.
RULES = {
    "few_words": "n_words < 50",
    "repeated_words": "100 * n_repeat_words > 50 * n_words",
    "many_symbols": "10 * n_symbols > n_words",
    "repeated_lines": "10 * n_dup_lines > 4 * n_lines",
    "capitals": "2 * n_capital_words > n_words",
    "word_length": "word_chars < 2 * n_words or word_chars > 14 * n_words",
}

#: Versioned policies: the rules that a document must pass to be kept.
POLICIES = {
    "base": ("few_words", "repeated_words"),
    "web-1": tuple(RULES),
}

MEASURES = (
    "n_words long, word_chars long, n_symbols long, n_lines long, n_dup_lines long, "
    "n_repeat_words long, n_capital_words long"
)
_SPACES = " \t\n\v\f\r"
_SYMBOLS = "#*$%&|<>"


def repeated_words(words: list) -> int:
    """Words that lie in a window of three words found at least twice."""
    windows = list(zip(words, words[1:], words[2:]))
    if len(set(windows)) == len(windows):
        return 0
    counts = Counter(windows)
    total, counted = 0, 0  # words before position ``counted`` are done with
    for i, window in enumerate(windows):
        if counts[window] > 1:
            total += i + 3 - max(i, counted)
            counted = i + 3
    return total


def measure(text: str | None) -> tuple:
    """The measurements of one text, in the order of ``MEASURES``."""
    text = text or ""
    words = text.encode().split()
    lines = [x for x in text.split("\n") if x.strip(_SPACES)]
    return (
        len(words),
        len(text) - sum(map(text.count, _SPACES)),
        sum(map(text.count, _SYMBOLS)),
        len(lines),
        len(lines) - len(set(lines)),
        repeated_words(words),
        sum(map(bytes.isupper, words)),
    )


def policy_mask(policy: str) -> int:
    return sum(1 << list(RULES).index(rule) for rule in POLICIES[policy])


def judged(measured: DataFrame) -> DataFrame:
    """Add ``failed``: one bit for each rule that the measurements fail."""
    bits = [F.when(F.expr(fails), 1 << i).otherwise(0).cast("long") for i, fails in enumerate(RULES.values())]
    return measured.withColumn("failed", reduce(Column.__add__, bits))


def rule_ledger(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per input row: the id, every measurement, and ``failed`` with a bit per failed rule.

    Words are runs of anything but ASCII white space.  A null text is measured
    as an empty one.  Ids may be null or repeated, and other columns are not read.
    """
    return judged(with_derived(docs, [id_col], [text_col], measure, MEASURES))


def passes(policy: str) -> Column:
    """Whether a ledger row passes every rule of a policy."""
    return F.col("failed").bitwiseAND(F.lit(policy_mask(policy))) == 0


def ablation(ledger: DataFrame, policy: str) -> DataFrame:
    """For each rule of a policy: ``failing`` documents, and those that it ``alone`` rejects.

    The ledger is first folded to one count per combination of failed rules,
    of which there are at most two to the number of rules.
    """
    mask = policy_mask(policy)
    combos = ledger.groupBy(F.col("failed").bitwiseAND(F.lit(mask)).alias("failed")).agg(F.count(F.lit(1)).alias("n"))
    rules = F.explode(F.array(*(F.struct(F.lit(r).alias("rule"), F.lit(1 << list(RULES).index(r)).alias("bit")) for r in POLICIES[policy])))
    return (
        combos.withColumn("r", rules)
        .groupBy(F.col("r.rule").alias("rule"))
        .agg(
            F.sum(F.when(F.col("failed").bitwiseAND(F.col("r.bit")) != 0, F.col("n")).otherwise(0)).alias("failing"),
            F.sum(F.when(F.col("failed") == F.col("r.bit"), F.col("n")).otherwise(0)).alias("alone"),
        )
    )


def keep_good(docs: DataFrame, policy: str = "web-1", text_col: str = "text") -> DataFrame:
    """The rows of ``docs``, all columns unchanged, whose text passes the policy.

    Each row is judged where it stands, so null or repeated ids do no harm.
    """
    rows = docs.select(F.struct(*docs.columns).alias("row"), F.col(text_col).alias("text"))
    return judged(with_derived(rows, ["row"], ["text"], measure, MEASURES)).where(passes(policy)).select("row.*")
