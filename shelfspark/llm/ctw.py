"""Probabilities of texts by context-tree weighting.

The context of a byte is the two bytes before it, the three before it and so on up
to six.  Every context that the texts hold is a node of the tree.  A node estimates
the next byte from its own counts, less a discount that goes to what the next shorter
context expects, so that new words are spelled by the habits of the known ones.  The
weighting mixes the estimates of all depths by how well they code the training texts.

Nodes are rows, so the tree grows with the corpus.  A context and the byte after it fit
one integer, and shorter contexts are its lower bytes.  All contexts that end in the
same two bytes lie in one part, which is weighted independently of the others.

A word model with add-one smoothing over all words is scored beside it, as a
baseline.  Both see a text as its lower-cased words with one space between them.
The most frequent words and contexts travel to the texts, as many as fit a
bounded table; the others are joined.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfspark.llm.hashing import WordHasher
from shelfspark.plans.workspace import saved

_DEPTH = 6
_END = 255  # no UTF-8 text holds this byte
_SHARED = 2  # bytes of the shortest contexts; longer ones lie with the one they end in
_DISCOUNT = 0.75  # taken from the count of every byte seen in a context
_PARTS = 256
_COMMON = 1 << 21
_CHUNK = 1 << 22
_TOGETHER = 1 << 20  # characters of texts that are looked up together
_WORD = np.uint64(1 << 63)  # marks the keys of words; those of contexts are positive

_PACKED = "part bigint, keys array<bigint>, n array<bigint>"
SCORES = "row bigint, doc_id bigint, n_tokens bigint, n_bytes bigint, score double, known bigint, logs double, rare array<bigint>, times array<int>"

_PLAIN = np.arange(256, dtype=np.uint8)
_PLAIN[65:91] += 32
_PLAIN[9:14] = 32


def places(text: str | None) -> np.ndarray:
    """Every byte of a text, and its end, as an integer: the six bytes before it, then the byte itself."""
    codes = _PLAIN[np.frombuffer(b" " + (text or "").encode() + b" ", dtype=np.uint8)]
    codes = codes[1:][(codes[1:] != 32) | (codes[:-1] != 32)]  # one space after every word
    codes = np.concatenate([np.full(7, 32, np.uint8), codes[:-1], np.array([_END], np.uint8)])
    eights = np.ndarray(len(codes) - 7, ">i8", codes, strides=1)  # every eight bytes in a row
    return eights.astype(np.int64) & ((1 << 8 * (_DEPTH + 1)) - 1)


def _words(hasher: WordHasher, text: str | None) -> np.ndarray:
    return (hasher(text) | _WORD).view(np.int64)


def _summed(keys: list[np.ndarray], n: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """Distinct keys with the sums of their counts."""
    found, at = np.unique(np.concatenate(keys), return_inverse=True)
    return found, np.bincount(at, np.concatenate(n), len(found)).astype(np.int64)


def _packed(keys: np.ndarray, n: np.ndarray) -> pa.RecordBatch:
    """Keys and their counts, one row per part; the last ``_SHARED`` bytes of a context decide its part."""
    end = (keys >> 8) & ((1 << 8 * _SHARED) - 1)
    part = end * 40503 % 65537 % _PARTS
    order = np.argsort(part, kind="stable")
    starts = pa.array(np.searchsorted(part[order], np.arange(_PARTS + 1)), pa.int32())
    lists = [pa.ListArray.from_arrays(starts, pa.array(x[order], pa.int64())) for x in (keys, n)]
    return pa.RecordBatch.from_arrays([pa.array(np.arange(_PARTS), pa.int64()), *lists], names=["part", "keys", "n"])


def _counts(docs: DataFrame, learn: Column) -> DataFrame:
    """How often each word, and each byte after its context, occurs in the training texts, as rows of ``_PACKED``.

    Contexts that only other texts hold are there too, with 0.
    """

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher = WordHasher()
        keys, n = np.empty(0, dtype=np.int64), np.empty(0, dtype=np.int64)
        waiting, size = {1: [], 0: []}, 0

        def taken_in() -> tuple[np.ndarray, np.ndarray]:
            new = [(kind, np.unique(np.concatenate(x), return_counts=True)) for kind, x in waiting.items() if x]
            return _summed([keys, *[k for _, (k, _) in new]], [n, *[kind * times for kind, (_, times) in new]])

        for batch in batches:
            for text, learned in zip(batch["text"].to_pylist(), batch["learned"].to_pylist()):
                found = places(text)
                waiting[learned].append(np.concatenate([found, _words(hasher, text)]) if learned else found)
                size += len(found)
                if size > _CHUNK:
                    keys, n = taken_in()
                    waiting, size = {1: [], 0: []}, 0
                if len(keys) > _CHUNK:
                    yield _packed(keys, n)
                    keys, n = keys[:0], n[:0]
        keys, n = taken_in()
        yield _packed(keys, n)

    texts = docs.select("text", F.coalesce(learn, F.lit(False)).cast("int").alias("learned"))
    return texts.mapInArrow(rows, _PACKED)


def _log_gamma(x: np.ndarray) -> np.ndarray:
    """Natural logarithm of the gamma function for x > 0, by Stirling's series after a shift by 6."""
    shift = np.log(x * (x + 1) * (x + 2)) + np.log((x + 3) * (x + 4) * (x + 5))
    y = x + 6
    return (y - 0.5) * np.log(y) - y + 0.5 * np.log(2 * np.pi) + 1 / (12 * y) - 1 / (360 * y**3) - shift


def _estimate(n: np.ndarray, total: np.ndarray, kinds: np.ndarray, shorter: np.ndarray) -> np.ndarray:
    """Probability of a byte seen ``n`` times in a context that was seen ``total`` times with ``kinds`` different bytes."""
    return (np.maximum(n - _DISCOUNT, 0) + (1 + _DISCOUNT * kinds) * shorter) / (total + 1)


def _coded(n: np.ndarray, at: np.ndarray, total: np.ndarray, kinds: np.ndarray, shorter: np.ndarray) -> np.ndarray:
    """Log probability that each context gives to all bytes that followed it, coded one after the other."""
    seen = n > 0
    bytes_ = np.bincount(at[seen], _log_gamma(n[seen] - _DISCOUNT) - _log_gamma(1 - _DISCOUNT) + np.log(shorter[seen]), len(total))
    first = 1 / _DISCOUNT
    new = _log_gamma(first + kinds) - _log_gamma(first + 1) + (kinds - 1) * np.log(_DISCOUNT)
    return np.where(total > 0, bytes_ + new - _log_gamma(total + 1), 0.0)


def _weighted(keys: np.ndarray, n: np.ndarray) -> np.ndarray:
    """Probability of each key's byte after its context, given all keys whose contexts end in the same ``_SHARED`` bytes."""
    # Per depth, the longest first: keys, their counts, and in how many longer contexts they occur.
    levels, up = {_DEPTH: (keys, n.astype(float), n.astype(float))}, {}
    for depth in range(_DEPTH, _SHARED, -1):
        longer, times, _ = levels[depth]
        short, up[depth] = np.unique(longer & ((1 << 8 * depth) - 1), return_inverse=True)
        levels[depth - 1] = short, np.bincount(up[depth], times), np.bincount(up[depth], times > 0)

    nodes, estimates, coded = {}, {}, {}
    shorter = np.full(len(levels[_SHARED][0]), 1 / 256)
    for depth in range(_SHARED, _DEPTH + 1):
        found, times, spread = levels[depth]
        contexts, at = np.unique(found >> 8, return_inverse=True)
        total, kinds = np.bincount(at, times), np.bincount(at, times > 0)
        nodes[depth] = contexts, at
        estimates[depth] = _estimate(times, total[at], kinds[at], shorter)
        coded[depth] = _coded(times, at, total, kinds, shorter)
        if depth < _DEPTH:
            shorter = _estimate(spread, np.bincount(at, spread)[at], kinds[at], shorter)[up[depth + 1]]

    stop, mixed = {_DEPTH: np.ones(len(nodes[_DEPTH][0]))}, coded[_DEPTH]
    for depth in range(_DEPTH - 1, _SHARED - 1, -1):
        contexts = nodes[depth][0]
        parent = np.searchsorted(contexts, nodes[depth + 1][0] & ((1 << 8 * depth) - 1))
        below = np.bincount(parent, mixed, len(contexts))
        stop[depth] = 1 / (1 + np.exp(np.minimum(below - coded[depth], 700)))
        mixed = np.logaddexp(coded[depth], below) - np.log(2)

    sure, left = 0.0, 1.0  # what the estimates so far add up to, and the weight left for longer contexts
    for depth in range(_SHARED, _DEPTH + 1):
        if depth > _SHARED:
            sure, left = sure[up[depth]], left[up[depth]]
        here = stop[depth][nodes[depth][1]]
        sure, left = sure + left * here * estimates[depth], left * (1 - here)
    return sure


def _logs(packed: DataFrame) -> DataFrame:
    """``key, n, log`` for the distinct keys of ``_PACKED`` rows: log10 of a word's count plus one, or of a byte's probability."""

    def part(rows: pa.Table) -> pa.Table:
        flat = [pa.concat_arrays([x.flatten() for x in rows[c].chunks]).to_numpy() for c in ("keys", "n")]
        keys, n = _summed([flat[0]], [flat[1]])
        words = np.searchsorted(keys, 0)
        logs = np.log10(np.concatenate([n[:words] + 1.0, _weighted(keys[words:], n[words:])]))
        return pa.table({"key": keys, "n": n, "log": logs})

    return packed.groupBy("part").applyInArrow(part, "key bigint, n bigint, log double")


def context_tree(counts: DataFrame) -> DataFrame:
    """``key, n, log``: the log10 probability of each byte after its context, for every distinct key of ``counts`` (``key, n``)."""

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield _packed(batch["key"].to_numpy(), batch["n"].to_numpy())

    return _logs(counts.select("key", "n").mapInArrow(rows, _PACKED))


def _most_frequent(values: DataFrame) -> DataFrame:
    """The rows of ``values`` with the greatest ``n``: all from a power of two on, so many that ``_COMMON`` holds them."""
    bits = F.length(F.bin("n")).alias("bits")
    sizes = {r["bits"]: r["rows"] for r in values.where("n > 0").groupBy(bits).agg(F.count(F.lit(1)).alias("rows")).collect()}
    least, held = 64, 0
    while least > 1 and held + sizes.get(least - 1, 0) <= _COMMON:
        least -= 1
        held += sizes.get(least, 0)
    return values.where((F.col("n") > 0) & (bits >= least))


def score_texts(docs: DataFrame, learn: Column) -> DataFrame:
    """Word-model and context-tree probabilities of every text.

    ``docs`` has ``doc_id`` and ``text``; other columns are ignored.  The models
    learn from the texts for which ``learn`` holds.  Returns ``doc_id``,
    ``n_tokens`` (words and one end), ``n_known`` (tokens seen in training),
    ``train_tokens``, ``base_score`` and ``score`` (log10 probability of the text by the word model
    and by the context tree) and ``bits_per_byte``.  NULL counts as the
    empty text.  One row per input row.  Words compare by 64-bit hashes.
    """
    values = saved(_logs(_counts(docs, learn)), "values")
    n_texts = docs.where(learn).count()
    words = values.where("key < 0")
    total, distinct = words.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count(F.lit(1))).first()
    train_tokens, distinct = total + n_texts, distinct + (n_texts > 0)

    common = _most_frequent(values).select("key", "log").toArrow()  # at most _COMMON rows
    order = np.argsort(common["key"].to_numpy())
    model = docs.sparkSession.sparkContext.broadcast((common["key"].to_numpy()[order], common["log"].to_numpy()[order]))

    def scored(ids: list[tuple[int, int | None]], texts: list[str | None], hasher: WordHasher) -> pa.RecordBatch:
        frequent, logs = model.value
        words, at = [_words(hasher, text) for text in texts], [places(text) for text in texts]
        n_words, n_places = np.array([len(x) for x in words]), np.array([len(x) for x in at])
        owner = np.concatenate([np.repeat(np.arange(len(texts)), n) for n in (n_words, n_places)])
        is_word = np.arange(len(owner)) < n_words.sum()
        found, which = np.unique(np.concatenate(words + at), return_inverse=True)
        spot = np.minimum(np.searchsorted(frequent, found), max(len(frequent) - 1, 0))
        hit = frequent[spot] == found if len(frequent) else np.zeros(len(found), dtype=bool)
        value = np.where(hit, logs[spot], 0.0)[which] if len(frequent) else np.zeros(len(which))
        hit = hit[which]
        score = np.bincount(owner[~is_word], value[~is_word], len(texts))
        base = np.bincount(owner[is_word], value[is_word], len(texts)) + np.log10(n_texts + 1.0)
        known = np.bincount(owner[is_word & hit], minlength=len(texts)) + (n_texts > 0)
        rare, times = np.unique(owner[~hit] * len(found) + which[~hit], return_counts=True)
        starts = pa.array(np.searchsorted(rare, np.arange(len(texts) + 1) * len(found)), pa.int32())
        lists = [pa.array(found[rare % len(found)]), pa.array(times, pa.int32())]
        columns = [pa.array(x, pa.int64()) for x in (*zip(*ids), n_words + 1, n_places - 1)]
        columns += [pa.array(score), pa.array(known, pa.int64()), pa.array(base), *[pa.ListArray.from_arrays(starts, x) for x in lists]]
        return pa.RecordBatch.from_arrays(columns, names=[x.split()[0] for x in SCORES.split(", ")])

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher = WordHasher()
        for batch in batches:
            ids, texts, size = [], [], 0
            for row, doc_id, text in zip(*(batch[c].to_pylist() for c in ("row", "doc_id", "text"))):
                ids.append((row, doc_id))
                texts.append(text)
                size += len(text or "")
                if size > _TOGETHER:
                    yield scored(ids, texts, hasher)
                    ids, texts, size = [], [], 0
            if ids:
                yield scored(ids, texts, hasher)

    texts = docs.select(F.monotonically_increasing_id().alias("row"), "doc_id", "text")
    scored = saved(texts.mapInArrow(rows, SCORES), "scores")
    rare = scored.select("row", F.explode(F.arrays_zip("rare", "times")).alias("r")).select("row", F.col("r.rare").alias("key"), "r.times")
    rare = rare.join(values, "key")
    word, part = F.col("key") < 0, F.col("times") * F.col("log")
    rare = rare.groupBy("row").agg(
        F.sum(F.when(word, part)).alias("rare_logs"),
        F.sum(F.when(word, F.col("times"))).alias("rare_known"),
        F.sum(F.when(~word, part)).alias("rare_score"),
    )
    every = float(np.log10(train_tokens + distinct + 1))
    score = F.col("score") + F.coalesce("rare_score", F.lit(0.0))
    return scored.join(rare, "row", "left").select(
        "doc_id",
        "n_tokens",
        (F.col("known") + F.coalesce("rare_known", F.lit(0))).cast("bigint").alias("n_known"),
        F.lit(train_tokens).cast("bigint").alias("train_tokens"),
        (F.col("logs") + F.coalesce("rare_logs", F.lit(0.0)) - F.col("n_tokens") * F.lit(every)).alias("base_score"),
        score.alias("score"),
        F.when(F.col("n_bytes") > 0, -score / float(np.log10(2)) / F.col("n_bytes")).alias("bits_per_byte"),
    )
