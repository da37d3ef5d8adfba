"""Product quantization of vectors in exact integer arithmetic.

Components become integers and each vector is cut into equal parts.  Every part position
learns a codebook by k-means; a vector is then stored as one byte per part.

Finding the nearest entry is the expensive step, and pivots shorten it.  Some fixed parts
serve as pivots, and the distance of every part to them is computed once and stored.  In a
round only the few distances between pivots and entries are new.  By the triangle
inequality, the difference of two distances to a pivot is a lower bound of the distance between a
part and an entry.  The entries with the least bounds are evaluated first, and of the others only
those that could still be nearer.

Tasks return sums per entry, so a round brings one codebook's worth of numbers together.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import sha256

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfspark.plans.workspace import saved
from shelfspark.llm.skew import deal, frequent_keys, repeat

_LARGEST = 1 << 24  # integer components end here, so that squared distances fit 64 bits
_SLICE = 256  # vectors compared at once, which bounds the memory of a task
_FIRST = 8  # entries evaluated before the others are pruned


def integers(vector: Column, scale: int) -> Column:
    """``floor(scale * x)`` of every component; NULL for a vector with a NULL or non-finite one."""
    values = F.transform(vector, lambda x: F.floor(x.cast("double") * scale))
    usable = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    bounded = F.transform(values, lambda x: F.greatest(F.lit(-_LARGEST), F.least(F.lit(_LARGEST), x)).cast("int"))
    return F.when(usable, bounded)


def squared(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Squared distances along the last axis."""
    return np.sum((a - b) ** 2, axis=-1)


def choose_pivots(parts: np.ndarray, count: int) -> np.ndarray:
    """Up to ``count`` of ``parts`` that lie far apart: each is the farthest from those before it."""
    chosen = [0]
    nearest = squared(parts, parts[0])
    while len(chosen) < count and nearest.max() > 0:
        chosen.append(int(nearest.argmax()))
        nearest = np.minimum(nearest, squared(parts, parts[chosen[-1]]))
    return parts[chosen]


def nearest_entries(parts: np.ndarray, to_pivots: np.ndarray, entries: np.ndarray, pivots: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each part the index of its nearest entry, ties to the lower one, and their squared distance."""
    between = np.sqrt(squared(entries[:, None], pivots[None]))
    bounds = np.zeros((len(parts), len(entries)))
    for i in range(len(pivots)):
        np.maximum(bounds, np.abs(to_pivots[:, i, None] - between[None, :, i]), out=bounds)
    first = np.argpartition(bounds, min(_FIRST, len(entries)) - 1, axis=1)[:, :_FIRST]
    best = squared(parts[:, None], entries[first]).min(axis=1)
    # The margin covers the rounding of square roots.
    rows, columns = np.nonzero(bounds <= np.sqrt(best)[:, None] * (1 + 1e-9) + 1e-4)
    found = squared(parts[rows], entries[columns])
    starts = np.searchsorted(rows, np.arange(len(parts)))
    best = np.minimum.reduceat(found, starts) if len(parts) else found
    least = np.flatnonzero(found == best[rows])
    return columns[least[np.unique(rows[least], return_index=True)[1]]], best


class Quantizer:
    """Codebooks and pivots of every part position."""

    def __init__(self, first: np.ndarray, n_parts: int, n_pivots: int):
        self.cuts = [len(x) for x in np.array_split(np.arange(first.shape[1]), n_parts)]
        self.cuts = np.concatenate([[0], np.cumsum(self.cuts)])
        self.entries = first.astype(np.int64)
        self.pivots = [choose_pivots(part, n_pivots) for part in self.split(self.entries)]

    def split(self, vectors: np.ndarray) -> list[np.ndarray]:
        return [vectors[:, a:b] for a, b in zip(self.cuts, self.cuts[1:])]

    def pivot_distances(self, vectors: np.ndarray) -> np.ndarray:
        """Distances of all parts to their pivots, side by side."""
        return np.hstack([np.sqrt(squared(x[:, None], p[None])) for x, p in zip(self.split(vectors), self.pivots)])

    def assign(self, vectors: np.ndarray, distances: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Entry of every part, one column per position, and each vector's summed squared distance."""
        slices = [slice(i, i + _SLICE) for i in range(0, max(len(vectors), 1), _SLICE)]
        found = [self._assign_slice(vectors[s], distances[s]) for s in slices]
        return np.concatenate([f[0] for f in found]), np.concatenate([f[1] for f in found])

    def _assign_slice(self, vectors: np.ndarray, distances: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        ends = np.cumsum([len(p) for p in self.pivots])
        columns = zip(self.split(vectors), np.split(distances, ends[:-1], axis=1), self.split(self.entries), self.pivots)
        found = [nearest_entries(*x) for x in columns]
        return np.column_stack([f[0] for f in found]), np.sum([f[1] for f in found], axis=0)

    def update(self, totals: dict[int, int]) -> None:
        """Replaces entries that parts were assigned to by the floor of their mean; see :func:`_entry_sums`."""
        size, dims = self.entries.shape
        sums = np.zeros((size, dims + len(self.pivots)), dtype=np.int64)
        for place, total in totals.items():
            sums.flat[place] = total
        for i, (a, b) in enumerate(zip(self.cuts, self.cuts[1:])):
            used = sums[:, dims + i] > 0
            self.entries[used, a:b] = sums[used, a:b] // sums[used, dims + i, None]

    def digest(self) -> str:
        """SHA-256 of all components by part, entry and place, joined by commas."""
        numbers = [str(x) for part in self.split(self.entries) for x in part.ravel()]
        return sha256(",".join(numbers).encode()).hexdigest()


def _matrix(column: pa.Array, width: int, kind: type) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).astype(kind).reshape(len(column), width)


def _entry_sums(rows: DataFrame, quantizer: Quantizer) -> dict[int, int]:
    """Component sums and numbers of the parts assigned to each entry, by place in a table.

    The table has a row per entry, with a column for every component and then one for the number of parts at every position.
    """

    def sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        dims, n_parts = quantizer.entries.shape[1], len(quantizer.pivots)
        total = np.zeros((len(quantizer.entries), dims + n_parts), dtype=np.int64)
        for batch in batches:
            vectors = _matrix(batch["vector"], dims, np.int64)
            codes, _ = quantizer.assign(vectors, _matrix(batch["to_pivots"], sum(map(len, quantizer.pivots)), float))
            for i, (a, b) in enumerate(zip(quantizer.cuts, quantizer.cuts[1:])):
                np.add.at(total[:, a:b], codes[:, i], vectors[:, a:b])
                total[:, dims + i] += np.bincount(codes[:, i], minlength=len(total))
        places = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(places), pa.array(total.flat[places])], names=["place", "total"])

    parts = rows.select("vector", "to_pivots").mapInArrow(sums, "place bigint, total bigint")
    return dict(tuple(r) for r in parts.groupBy("place").agg(F.sum("total")).collect())


def quantize(
    vectors: DataFrame, n_parts: int = 4, size: int = 256, rounds: int = 4, scale: int = 1024, n_pivots: int = 8
) -> DataFrame:
    """Codes of all vectors and how well they fit; one row per usable input row.

    ``vectors`` has ``vec_id``, ``embedding`` and ``label``; other columns are ignored.  Returned are
    ``vec_id``, ``code`` (two hexadecimal digits per part), ``error`` (squared distance
    to the coded vector), ``label_error`` (``error`` summed over equal labels, NULLs together) and
    ``codebooks_sha256`` (see :meth:`Quantizer.digest`).

    The codebooks start as the vectors with the ``size`` (at most 256) smallest ids, NULL last, repeated ids by
    components.  Left out are vectors that are NULL, hold NULL or non-finite components, or have another
    length than the first of these.  Scaled components beyond 2^24 count as 2^24.  A length that ``n_parts``
    doesn't divide gives the first parts one component more.  An empty table gives an empty result.
    """
    usable = vectors.select("vec_id", "label", integers(F.col("embedding"), scale).alias("vector")).where("vector IS NOT NULL")
    usable = saved(usable, "vectors")
    first = [r.vector for r in usable.orderBy(F.asc_nulls_last("vec_id"), "vector").limit(size).collect()]
    first = np.array([v for v in first if len(v) == len(first[0])], dtype=np.int64).reshape(-1, len(first[0]) if first else 1)
    if not first.size:
        return usable.limit(0).selectExpr("vec_id", "'' AS code", "0L AS error", "0L AS label_error", "'' AS codebooks_sha256")
    quantizer = Quantizer(first, n_parts, n_pivots)

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            distances = quantizer.pivot_distances(_matrix(batch["vector"], first.shape[1], np.int64))
            lists = pa.FixedSizeListArray.from_arrays(pa.array(distances.ravel()), distances.shape[1]).cast(pa.list_(pa.float64()))
            yield pa.RecordBatch.from_arrays([*batch.columns, lists], names=[*batch.schema.names, "to_pivots"])

    same_length = usable.where(F.size("vector") == first.shape[1])
    kind = same_length.schema.simpleString()[len("struct<"):-1]
    rows = saved(same_length.mapInArrow(measure, f"{kind},to_pivots:array<double>"), "pivot-distances")
    for _ in range(rounds):
        quantizer.update(_entry_sums(rows, quantizer))

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            vectors_ = _matrix(batch["vector"], first.shape[1], np.int64)
            codes, errors = quantizer.assign(vectors_, _matrix(batch["to_pivots"], sum(map(len, quantizer.pivots)), float))
            texts = [row.tobytes().hex() for row in codes.astype(np.uint8)]
            yield pa.RecordBatch.from_arrays(
                [batch["vec_id"], batch["label"], pa.array(texts, pa.string()), pa.array(errors, pa.int64())],
                names=["vec_id", "label", "code", "error"],
            )

    kind = rows.select("vec_id", "label").schema.simpleString()[len("struct<"):-1]
    coded = rows.mapInArrow(encode, f"{kind},code:string,error:bigint")
    named = F.coalesce(F.concat(F.lit("="), F.col("label").cast("string")), F.lit(""))
    coded = saved(coded.select("vec_id", "code", "error", named.alias("label")), "codes")
    totals = saved(coded.groupBy("label").agg(F.sum("error").alias("label_error"), F.count(F.lit(1)).alias("n")), "label-errors")
    frequent = frequent_keys(totals, "label", "n")
    joined = deal(coded, frequent, "label", F.col("vec_id")).join(repeat(totals.drop("n"), frequent, "label"), ["label", "_share"])
    return joined.select("vec_id", "code", "error", "label_error", F.lit(quantizer.digest()).alias("codebooks_sha256"))
