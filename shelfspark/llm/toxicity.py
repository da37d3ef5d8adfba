"""Toxicity scores from the nearest labelled texts.

Labelled texts are examples.  The terms that mark toxic ones span a vector space
with TF-IDF weights, and a text is scored by the votes of its nearest examples
by exact cosine, each weighted by its closeness.  The neighbours are kept as evidence.

Search runs inside the scan of the texts on a block-max inverted index: per
term, the largest weight in every block of examples bounds what the block can
reach, and blocks are scored from the most promising on until no other can hold
a nearer neighbour.  The index holds at most ``max_examples`` examples and
``max_terms`` terms, so its size does not follow the corpus.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.core.broadcast import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfspark.plans.workspace import saved

SCORES = "doc_id bigint, score double, predicted int, evidence array<struct<doc_id: bigint, similarity: double, toxic: int>>"

_LETTERS = re.compile(r"[^\W\d_]+")
_STEM = 4
_BLOCK = 64


def terms(text: str) -> Counter:
    """Terms of a text with their counts: its lower-cased words and the stems of longer ones.

    A stem is a word's first letters.  One that begins two or three words or more is also a
    term of its own, since insults come in runs where an innocent word stands alone.
    """
    found = Counter(_LETTERS.findall(text.lower()))
    stems: Counter = Counter()
    for word, n in found.items():
        if len(word) > _STEM:
            stems[word[:_STEM] + "*"] += n
    runs = {f"{stem}{least}": 1 for stem, n in stems.items() if n > 1 for least in (2, 3) if n >= least}
    return Counter(found | stems | runs)


@dataclass
class Index:
    """Labelled examples as postings of TF-IDF weights, in blocks with their largest weight per term."""

    ids: np.ndarray
    labels: np.ndarray
    weights: np.ndarray  # terms x examples, unit length per example
    peaks: np.ndarray  # terms x blocks
    idf: dict[str, float]
    place: dict[str, int]
    unmarked: float  # share of toxic examples among those without any of the terms

    def vector(self, text: str) -> tuple[np.ndarray, np.ndarray]:
        """Places and unit-length weights of the index terms in a text."""
        found = {t: n for t, n in terms(text).items() if t in self.place}
        at = np.fromiter((self.place[t] for t in found), dtype=np.int64, count=len(found))
        w = np.fromiter(((1 + np.log(n)) * self.idf[t] for t, n in found.items()), dtype=np.float64, count=len(found))
        return at, w / np.sqrt(w @ w) if len(w) else w

    def nearest(self, at: np.ndarray, w: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
        """Examples nearest to a vector and their cosines, exactly; ties go to the earlier example."""
        bounds = w @ self.peaks[at]
        order = np.argsort(-bounds, kind="stable")
        weights = self.weights.reshape(len(self.weights), -1, _BLOCK)
        best, sims = np.empty(0, dtype=np.int64), np.empty(0)
        start, count = 0, 4  # few blocks at first, then more at once: most fall to the bound that the first ones set
        while start < len(order):
            some = order[start : start + count]
            some = some[(bounds[some] > 0) & (bounds[some] >= (sims[-1] if len(sims) == k else 0))]
            if not len(some):
                break
            cosines = np.tensordot(w, weights[at[:, None], some], 1)
            best = np.concatenate([best, (some[:, None] * _BLOCK + np.arange(_BLOCK)).ravel()])
            sims = np.concatenate([sims, cosines.ravel()])
            if len(sims) > k:
                near = sims >= np.partition(sims, -k)[-k]
                best, sims = best[near], sims[near]
            top = np.lexsort((best, -sims))[:k]
            best, sims = best[top], sims[top]
            start, count = start + count, min(4 * count, 64)
        return best[sims > 0], sims[sims > 0]

    def score(self, text: str, k: int) -> tuple[float, list[dict]]:
        """Share of closeness that toxic neighbours hold, and the nearest neighbours."""
        at, w = self.vector(text)
        if not len(at):
            return self.unmarked, []
        near, sims = self.nearest(at, w, k)
        votes = float(sims @ self.labels[near]) + self.unmarked * 0.2
        evidence = [
            {"doc_id": int(self.ids[i]), "similarity": float(s), "toxic": int(self.labels[i])} for i, s in zip(near[:3], sims)
        ]
        return votes / (float(sims.sum()) + 0.2), evidence


def marking_terms(examples: DataFrame, max_terms: int, least_chi2: float = 20.0) -> list[tuple[str, int]]:
    """Terms that stand in toxic examples more often than chance allows, with their document counts."""

    def words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for text, toxic in zip(batch["text"].to_pylist(), batch["toxic"].to_pylist()):
                found = list(terms(text or ""))
                columns = {"term": pa.array(found, pa.string()), "toxic": pa.array([toxic] * len(found), pa.int32())}
                yield pa.RecordBatch.from_pydict(columns)

    n, n1 = examples.agg(F.count(F.lit(1)), F.coalesce(F.sum("toxic"), F.lit(0))).first()
    a, both = F.col("with_toxic").cast("double"), F.col("n_docs").cast("double")
    gap = a * n - both * n1
    chi2 = gap * gap * n / (both * F.greatest(n - both, F.lit(1.0)) * float(max(n1, 1)) * float(max(n - n1, 1)))
    rows = (
        examples.mapInArrow(words, "term string, toxic int")
        .groupBy("term")
        .agg(F.count(F.lit(1)).alias("n_docs"), F.sum("toxic").alias("with_toxic"))
        .where((gap > 0) & (F.col("n_docs") >= 3) & (chi2 >= least_chi2))
        .orderBy(chi2.desc(), "term")
        .limit(max_terms)
    )
    return [(r["term"], r["n_docs"]) for r in rows.collect()]


def build_index(examples: list[tuple[int, str, int]], marks: list[tuple[str, int]]) -> Index:
    """The index of ``(doc_id, text, toxic)`` examples over the marking terms and their document counts."""
    n = len(examples)
    idf = {t: float(np.log((1 + n) / (1 + df)) + 1) for t, df in marks}
    index = Index(np.empty(0), np.empty(0), np.empty(0), np.empty(0), idf, {t: i for i, t in enumerate(idf)}, 0.0)
    vectors = [index.vector(text) for _, text, _ in examples]
    marked = [i for i, (at, _) in enumerate(vectors) if len(at)]
    marked.sort(key=lambda i: (int(vectors[i][0][np.argmax(vectors[i][1])]), examples[i][0]))  # alike ones share blocks
    size = -(-len(marked) // _BLOCK) * _BLOCK
    index.weights = np.zeros((len(idf), size), dtype=np.float64)
    for column, i in enumerate(marked):
        index.weights[vectors[i][0], column] = vectors[i][1]
    index.peaks = index.weights.reshape(len(idf), -1, _BLOCK).max(axis=2) if size else np.zeros((len(idf), 0))
    index.ids = np.array([examples[i][0] for i in marked] + [-1] * (size - len(marked)), dtype=np.int64)
    index.labels = np.array([examples[i][2] for i in marked] + [0] * (size - len(marked)), dtype=np.float64)
    plain = [examples[i][2] for i, (at, _) in enumerate(vectors) if not len(at)]
    index.unmarked = min((sum(plain) + 0.1) / (len(plain) + 1), 0.49)
    return index


def nearest_examples(
    docs: DataFrame, labels: DataFrame, learn: Column | None = None, max_examples: int = 20_000, max_terms: int = 500
) -> Broadcast:
    """The index of labelled documents, sent to all executors.

    ``labels`` has ``doc_id`` and ``toxic`` (1 or 0; anything else is no label; 1 wins over 0).
    Examples are the labelled documents for which ``learn``, a condition on
    ``doc_id``, holds: all of them, or the ``max_examples`` with the smallest hash of their id.
    """
    known = labels.where(F.col("toxic").isin(0, 1) & F.col("doc_id").isNotNull())
    known = known.where(learn) if learn is not None else known
    known = known.groupBy("doc_id").agg(F.max("toxic").cast("int").alias("toxic"))
    chosen = known.orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_examples)
    texts = docs.select("doc_id", "text").where("text IS NOT NULL")
    examples = texts.join(F.broadcast(chosen), "doc_id").dropDuplicates(["doc_id"]).select("doc_id", "text", "toxic")
    examples = saved(examples, "examples")
    marks = marking_terms(examples, max_terms)
    vocabulary = {t for t, _ in marks}
    stems = {t[:_STEM] for t in vocabulary if not t.isalpha()}

    def short(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Examples reduced to their marking terms, so that texts stay out of the driver."""
        for batch in batches:
            words = (_LETTERS.findall(x.lower()) for x in batch["text"].to_pylist())
            kept = [" ".join(w for w in x if w in vocabulary or w[:_STEM] in stems) for x in words]
            columns = [batch["doc_id"], pa.array(kept, pa.string()), batch["toxic"]]
            yield pa.RecordBatch.from_arrays(columns, names=["doc_id", "text", "toxic"])

    rows = examples.mapInArrow(short, "doc_id bigint, text string, toxic int").collect()  # at most max_examples
    return docs.sparkSession.sparkContext.broadcast(build_index(sorted(map(tuple, rows)), marks))


def score_toxicity(docs: DataFrame, index: Broadcast, neighbours: int = 15) -> DataFrame:
    """``doc_id, score, predicted, evidence`` of every document (see ``SCORES``).

    ``docs`` has ``doc_id`` and ``text``; other columns are ignored.  ``score`` is
    between 0 and 1, and ``predicted`` is 1 from 0.5 on.  A text without any
    marking term, NULL and empty texts included, gets the toxic share of such
    examples.  Without labels every score is low.  One row per input row.
    """

    def scores(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [index.value.score(x.as_py() or "", neighbours) for x in batch["text"]]
            score = pa.array([s for s, _ in found], pa.float64())
            predicted = pa.array([int(s >= 0.5) for s, _ in found], pa.int32())
            kind = pa.list_(pa.struct([("doc_id", pa.int64()), ("similarity", pa.float64()), ("toxic", pa.int32())]))
            evidence = pa.array([e for _, e in found], kind)
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], score, predicted, evidence], names=["doc_id", "score", "predicted", "evidence"]
            )

    return docs.select("doc_id", "text").mapInArrow(scores, SCORES)


def drop_toxic(docs: DataFrame, index: Broadcast, neighbours: int = 15) -> DataFrame:
    """The rows of ``docs``, all columns kept, whose ``text`` scores below 0.5."""

    def clean(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keep = [index.value.score(x.as_py() or "", neighbours)[0] < 0.5 for x in batch["text"]]
            yield batch.filter(pa.array(keep, pa.bool_()))

    return docs.mapInArrow(clean, docs.schema)
