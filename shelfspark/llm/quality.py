"""Quality rules as a ledger of failure bits.

Every rule is evaluated once per document.  The ledger keeps the measurements
and one BIGINT whose bit ``i`` says that rule ``i`` failed.  A policy is a
versioned set of rules, that is, a bit mask: applying one, or comparing many, is
bit arithmetic on the stored ledger and never reads a text again.

All measures are array and string functions inside the scan; nothing is
exploded or shuffled.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfspark.llm.words import WORD

_SPACE = " \t\n\x0b\x0c\r"
_SYMBOLS = "[#*$%&|<>]"
_WINDOW = 3  # words; _windows builds windows of this length


def _ratio(a: str, b: str) -> Column:
    return F.when(F.col(b) > 0, F.col(a) / F.col(b)).otherwise(0.0)


# Rule name -> condition under which a document fails it.  The place in this dict is the rule's
# bit, so new rules go at the end.
RULES = {
    "too_few_words": lambda: F.col("n_words") < 50,
    "repeated_words": lambda: 100 * F.col("n_repeat_words") > 50 * F.col("n_words"),
    "symbols": lambda: _ratio("n_symbols", "n_words") > 0.1,
    "word_length": lambda: ~_ratio("word_chars", "n_words").between(2, 12),
    "repeated_lines": lambda: _ratio("n_dup_lines", "n_lines") > 0.5,
    "upper_case": lambda: _ratio("n_upper", "word_chars") > 0.5,
}

BASE = ("too_few_words", "repeated_words")

# Policy version -> rules whose failure rejects a document.
POLICIES = {
    1: BASE,
    2: (*BASE, "symbols", "word_length", "repeated_lines", "upper_case"),
}


def mask_of(rules: tuple[str, ...]) -> int:
    """The bit mask of a set of rules."""
    return sum(1 << list(RULES).index(name) for name in rules)


def _windows(hashes: Column) -> Column:
    """Hash of every three-word window of a text, in text order, from its words' hashes."""
    hashed = lambda a, b: F.xxhash64(a, b)
    count = F.greatest(F.size(hashes) - 2, F.lit(0))
    pairs = F.zip_with(F.slice(hashes, 1, count), F.slice(hashes, 2, count), hashed)
    return F.zip_with(pairs, F.slice(hashes, 3, count), hashed)


def _sorted_windows(hashes: Column) -> Column:
    """Windows with their starts, equal ones side by side; empty for a text that repeats none."""
    placed = F.transform(hashes, lambda h, i: F.struct(h.alias("h"), i.alias("i")))
    return F.when(F.size(F.array_distinct(hashes)) < F.size(hashes), F.sort_array(placed)).otherwise(F.array().cast("array<struct<h:bigint,i:int>>"))


def _repeated(ordered: Column) -> Column:
    """Starts, in text order, of the windows that occur at least twice."""
    same = lambda x, k: F.coalesce(F.get(ordered, k)["h"] == x["h"], F.lit(False))
    again = F.filter(ordered, lambda x, k: same(x, k - 1) | same(x, k + 1))
    return F.sort_array(F.transform(again, lambda x: x["i"]))


def _covered(places: Column) -> Column:
    """Number of words under the windows at ``places``: each adds the words up to the next one's start."""
    step = lambda p, k: F.least(F.lit(_WINDOW), F.coalesce(F.get(places, k + 1) - p, F.lit(_WINDOW)))
    return F.aggregate(F.transform(places, step), F.lit(0).cast("bigint"), lambda a, b: a + b)


def measure(docs: DataFrame) -> DataFrame:
    """``doc_id`` and the measurements of each document's ``text`` (BIGINT; NULL text measures as empty).

    ``n_words``, ``word_chars`` (code points in words), ``n_symbols`` (characters
    of ``#*$%&|<>``), ``n_upper`` (letters changed by lower-casing), ``n_lines``
    (lines with a word), ``n_dup_lines`` (of these, equal to an earlier one),
    ``n_repeat_words`` (words in a three-word window that occurs twice or more).
    """
    text = F.col("_text")
    lines = F.filter(F.split(text, "\n"), lambda x: F.btrim(x, F.lit(_SPACE)) != "")
    length = lambda c: F.length(c).cast("bigint")
    return (
        docs.select("doc_id", F.coalesce("text", F.lit("")).alias("_text"))
        .select("*", F.regexp_extract_all(text, F.lit(WORD), F.lit(0)).alias("_words"), lines.alias("_lines"))
        .select("*", F.transform("_words", lambda w: F.xxhash64(w)).alias("_hashes"))
        .select("*", _windows(F.col("_hashes")).alias("_windows"))
        .select("*", _sorted_windows(F.col("_windows")).alias("_sorted"))
        .select("*", _repeated(F.col("_sorted")).alias("_places"))
        .select(
            "doc_id",
            F.size("_words").cast("bigint").alias("n_words"),
            length(F.array_join("_words", "")).alias("word_chars"),
            F.regexp_count(text, F.lit(_SYMBOLS)).cast("bigint").alias("n_symbols"),
            F.size("_lines").cast("bigint").alias("n_lines"),
            (F.size("_lines") - F.size(F.array_distinct("_lines"))).cast("bigint").alias("n_dup_lines"),
            _covered(F.col("_places")).alias("n_repeat_words"),
            length(F.regexp_replace(text, r"\P{Lu}+", "")).alias("n_upper"),
        )
    )


def ledger(docs: DataFrame) -> DataFrame:
    """Measurements of each document and ``failed``, the bits of the rules it fails.

    ``docs`` has ``doc_id`` and ``text``; other columns are ignored.  One row per
    input row, repeated or NULL ids included; an empty table gives an empty ledger.
    """
    bits = [F.when(rule(), F.lit(1 << i)).otherwise(0).cast("bigint") for i, rule in enumerate(RULES.values())]
    return measure(docs).withColumn("failed", reduce(lambda a, b: a.bitwiseOR(b), bits))


def fails(rules: tuple[str, ...]) -> Column:
    """True for a ledger row that fails at least one of ``rules``."""
    return F.col("failed").bitwiseAND(F.lit(mask_of(rules)).cast("bigint")) != 0


def ablation(ledger_rows: DataFrame, rules: tuple[str, ...]) -> DataFrame:
    """What each rule of a policy does: ``rule, n_failed, n_only`` (rejected by this rule alone).

    The ledger is reduced to one row per combination of failed bits first.
    """
    mask = F.lit(mask_of(rules)).cast("bigint")
    combos = ledger_rows.groupBy(F.col("failed").bitwiseAND(mask).alias("bits")).agg(F.count(F.lit(1)).alias("n"))
    named = F.explode(F.array(*[F.struct(F.lit(r).alias("rule"), F.lit(mask_of((r,))).cast("bigint").alias("bit")) for r in rules]))
    hit = F.col("bits").bitwiseAND(F.col("r.bit")) != 0
    return (
        combos.select("bits", "n", named.alias("r"))
        .groupBy(F.col("r.rule").alias("rule"))
        .agg(
            F.sum(F.when(hit, F.col("n")).otherwise(0)).alias("n_failed"),
            F.sum(F.when(F.col("bits") == F.col("r.bit"), F.col("n")).otherwise(0)).alias("n_only"),
        )
    )
