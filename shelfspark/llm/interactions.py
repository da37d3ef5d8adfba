"""How quality filters overlap, and what their order changes.

Every document is tested by each filter once.  Its failures become the bits of one number, and
documents with equal bits are counted together, so any order of the filters is
answered from at most 32 counts per part of the corpus.

The filter for repeated texts needs other documents.  A document fails it when an
equal text stands under a smaller id: a left-semi join on the text's hash, the text
itself and the smaller id.  Only texts whose hash occurs more than once take part, and each
distinct text is offered once, by its smallest id, so a group of copies costs
as many comparisons as it has members.
"""

from __future__ import annotations

from itertools import permutations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfspark.plans.workspace import saved
from shelfspark.llm.skew import deal, frequent_keys, repeat
from shelfspark.llm.words import WORD

# Filter name -> failure condition on a text (``_text``) and the hashes of its words (``_words``).
TEXT_FILTERS = {
    "A": lambda: F.size("_words") < 50,
    "B": lambda: 100 * F.size(F.array_distinct("_words")) < 65 * F.size("_words"),
    "C": lambda: 100 * F.regexp_count("_text", F.lit("[A-Z]")).cast("bigint") > 5 * F.length("_text").cast("bigint"),
    "D": lambda: F.col("_text").rlike("[#$%&*|]"),
}
REPEATED = "E"
FILTERS = (*TEXT_FILTERS, REPEATED)


def bit(name: str) -> int:
    """The bit that a filter's failures have in ``failed``."""
    return 1 << FILTERS.index(name)


def _texts(docs: DataFrame, part: str, text: str) -> DataFrame:
    """``doc_id, part`` and the column ``text``, NULLs replaced by empty strings."""
    parts = F.coalesce(F.col(part).cast("string"), F.lit(""))
    return docs.select("doc_id", parts.alias("part"), F.coalesce("text", F.lit("")).alias(text))


def text_failures(docs: DataFrame, part: str) -> DataFrame:
    """``doc_id, part, hash, failed`` of every document, by the filters that read its text alone."""
    words = F.regexp_extract_all("_text", F.lit(WORD), F.lit(0))
    failed = [F.when(test(), bit(name)).otherwise(0) for name, test in TEXT_FILTERS.items()]
    return (
        _texts(docs, part, "_text")
        .select("*", F.transform(words, lambda w: F.xxhash64(w)).alias("_words"))
        .select("doc_id", "part", F.xxhash64("_text").alias("hash"), sum(failed[1:], failed[0]).alias("failed"))
    )


def repeated_texts(docs: DataFrame, part: str, tested: DataFrame) -> DataFrame:
    """``doc_id, part, hash`` of the documents whose text also stands under a smaller id.

    ``tested`` is the stored result of :func:`text_failures`.
    """
    counts = tested.groupBy("hash").agg(F.count(F.lit(1)).alias("n")).where("n > 1")
    counts = saved(counts, "repeated-hashes")
    frequent = saved(frequent_keys(counts, "hash", "n"), "frequent-hashes")
    texts = _texts(docs, part, "text").withColumn("hash", F.xxhash64("text"))
    several = deal(texts, frequent, "hash", F.col("doc_id")).join(
        repeat(counts.select("hash"), frequent, "hash"), ["hash", "_share"], "left_semi"
    )
    several = saved(several, "repeated-texts")
    first = several.groupBy("hash", "text").agg(F.min("doc_id").alias("first_id"))
    first = repeat(first, frequent, "hash").toDF("_hash", "_text", "first_id", "_of")
    same = (F.col("hash") == F.col("_hash")) & (F.col("_share") == F.col("_of")) & (F.col("text") == F.col("_text"))
    return several.join(first, same & (F.col("first_id") < F.col("doc_id")), "left_semi").select("doc_id", "part", "hash")


def combinations(docs: DataFrame, labels: DataFrame, part: str = "source") -> DataFrame:
    """``part, failed, n, n_good, n_toxic``: failing documents per part and combination of failed filters.

    The rows with ``failed`` 0 count all documents of their part.  ``n_good`` and ``n_toxic`` are
    the documents that ``labels`` marks with quality 1 and toxic 1; of several labels of a document the greatest marks count.
    """
    tested = saved(text_failures(docs, part), "tested")
    repeats = repeated_texts(docs, part, tested).withColumn("failed", F.lit(bit(REPEATED)))
    # A repeated row of one document is in both sides as often as it occurs.
    both = tested.where("failed > 0").unionByName(repeats).groupBy("doc_id", "part", "hash").agg(
        F.bit_or("failed").alias("failed"),
        F.greatest(F.count_if(F.col("failed") == bit(REPEATED)), F.count_if(F.col("failed") != bit(REPEATED))).alias("n"),
    )
    marks = labels.groupBy(F.col("doc_id").alias("_labelled")).agg(
        F.coalesce(F.max(F.col("quality") == 1), F.lit(False)).alias("good"),
        F.coalesce(F.max(F.col("toxic") == 1), F.lit(False)).alias("toxic"),
    )
    marked = both.join(marks, F.col("doc_id") == F.col("_labelled"), "left")
    counted = marked.groupBy("part", "failed").agg(
        F.sum("n").alias("n"), *[F.sum(F.when(F.col(c), F.col("n")).otherwise(0)).alias(f"n_{c}") for c in ("good", "toxic")]
    )
    nothing = F.lit(0).cast("bigint")
    totals = tested.groupBy("part").agg(F.lit(0).alias("failed"), F.count(F.lit(1)).alias("n"))
    return totals.select("*", nothing.alias("n_good"), nothing.alias("n_toxic")).unionByName(counted)


def order_effects(counts: DataFrame) -> DataFrame:
    """What each filter does at each place of every order, from the counts of :func:`combinations`.

    One row per part, order and step: documents ``kept`` after the step, ``removed`` by
    it, ``redundant`` (fail its filter but were removed earlier), ``unique_fails`` (fail its filter
    only), ``good_lost`` and ``toxic_lost`` (removed here), and ``shapley``, what the filter removes summed over all orders.
    """
    orders = ["".join(p) for p in permutations(FILTERS)]
    steps = [(o, i + 1, bit(o[i]), sum(map(bit, o[:i]))) for o in orders for i in range(len(o))]
    names = ("filter_order", "step", "own", "before")
    table = F.arrays_zip(*[F.lit(list(column)).alias(name) for name, column in zip(names, zip(*steps))])
    rows = counts.select("*", F.inline(table).alias(*names))

    failed, n = F.col("failed"), F.col("n")
    fails_it = failed.bitwiseAND(F.col("own")) != 0
    gone = failed.bitwiseAND(F.col("before")) != 0
    removed = fails_it & ~gone
    total = lambda when, value=n: F.sum(F.when(when, value).otherwise(0)).cast("bigint")
    return rows.groupBy("part", "filter_order", "step").agg(
        (total(failed == 0) - total(fails_it | gone)).alias("kept"),
        total(removed).alias("removed"),
        total(fails_it & gone).alias("redundant"),
        total(failed == F.col("own")).alias("unique_fails"),
        total(removed, F.col("n_good")).alias("good_lost"),
        total(removed, F.col("n_toxic")).alias("toxic_lost"),
        # Of k failed filters, each one comes first in 1/k of the orders.
        total(fails_it, n * (F.lit(len(orders)) / F.bit_count(failed)).cast("bigint")).alias("shapley"),
    )


def filter_interactions(docs: DataFrame, labels: DataFrame, part: str = "source") -> DataFrame:
    """Effects of every filter in every order of the filters, per value of the column ``part``.

    ``docs`` has ``doc_id``, ``text`` and ``part``, and ``labels`` has ``doc_id``, ``quality`` and
    ``toxic``; other columns are ignored.  A NULL text counts as empty, a NULL part as the
    empty string.  Repeated rows count each; an equal text under an equal or NULL id is no earlier copy.  An
    empty table gives no rows.  See :func:`order_effects` for the columns.
    """
    return order_effects(combinations(docs, labels, part))
