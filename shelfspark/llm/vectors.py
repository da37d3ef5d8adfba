"""Near-duplicate vectors by hierarchical navigable small-world graphs.

Vectors are dealt into shards of bounded size.  Each shard links every vector to
near and mutually distant neighbours on several levels, of which the upper ones
hold ever fewer vectors.  Every two shards meet once: the vectors of one are
searched for in the other, and those of a shard in itself.  From the top level
down, a beam of the best vectors found follows their links.
Vectors above the threshold are then followed to all others
above it, so large clusters are found whole.

Before a shard answers, it is audited: queries made from its own vectors are
answered by comparison with the whole shard, too, and the beam widens until it finds enough of what that finds.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfspark.operators.graph import components
from shelfspark.plans.workspace import saved

SHARD_ROWS = 1 << 14
_QUERY_ROWS = 1 << 16
_LINKS = 16
_FEWER = 16  # each level has one in so many vectors of the level below
_BATCH = 256
_RECALL = 0.95
_ROUNDING = 1e-4  # cosines in single precision are this exact at least


class SmallWorld:
    """The levels of a shard: for each, its members and their links (places in the shard)."""

    def __init__(self, vectors: np.ndarray):
        self.vectors = vectors.astype(np.float32)
        self.levels = []
        step = 1
        while True:
            members = np.arange(0, len(vectors), step)
            self.levels.append(self._link(members))
            if len(members) <= 4 * _LINKS:
                break
            step *= _FEWER
        self.top = members

    def _link(self, members: np.ndarray) -> np.ndarray:
        """Links of a level: the nearest half, then near ones that are closer to the vector than to those taken; and back."""
        own = self.vectors[members]
        width = min(len(members) - 1, 4 * _LINKS)
        links = np.full((len(self.vectors), 2 * _LINKS), -1, dtype=np.int32)
        if width < 1:
            return links
        for at in range(0, len(members), _BATCH):
            sims = own[at : at + _BATCH] @ own.T
            rows = np.arange(len(sims))
            sims[rows, at + rows] = -2
            near = np.argpartition(-sims, width - 1, axis=1)[:, :width]
            order = np.argsort(-np.take_along_axis(sims, near, axis=1), axis=1)
            near = np.take_along_axis(near, order, axis=1)
            close = np.take_along_axis(sims, near, axis=1)
            among = np.einsum("bid,bjd->bij", own[near], own[near])
            taken = np.zeros(near.shape, dtype=bool)
            for j in range(width):
                rival = np.where(taken[:, :j], among[:, j, :j], -2).max(axis=1, initial=-2)
                taken[:, j] = (taken.sum(axis=1) < _LINKS) & ((rival < close[:, j]) | (j < _LINKS // 2))
            for i, row in enumerate(near):
                chosen = members[row[taken[i]]]
                links[members[at + i], : len(chosen)] = chosen
        self._link_back(links, members)
        return links

    def _link_back(self, links: np.ndarray, members: np.ndarray) -> None:
        free = (links[members] >= 0).sum(axis=1)
        used = dict(zip(members.tolist(), free.tolist()))
        for a in members.tolist():
            for b in links[a, :_LINKS].tolist():
                if b >= 0 and used[b] < 2 * _LINKS and a not in links[b]:
                    links[b, used[b]] = a
                    used[b] += 1

    def _beam(self, links: np.ndarray, queries: np.ndarray, start: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
        """The best ``width`` vectors found for each query by following links from ``start``, and their cosines."""
        count = np.arange(len(queries))[:, None]
        seen = np.zeros((len(queries), len(self.vectors) + 1), dtype=bool)
        seen[:, -1] = True  # the place of missing links
        seen[count, start] = True
        cosine = lambda at: np.einsum("bd,bkd->bk", queries, self.vectors[at])
        best, sims = start, cosine(start)
        open_ = np.ones(best.shape, dtype=bool)
        while open_.any():
            turn = np.argsort(np.where(open_, -sims, 2), axis=1)[:, :4]
            going = np.take_along_axis(open_, turn, axis=1)
            np.put_along_axis(open_, turn, False, axis=1)
            next_ = np.where(going[:, :, None], links[np.take_along_axis(best, turn, axis=1)], -1).reshape(len(queries), -1)
            next_ = np.sort(next_, axis=1)
            next_[:, 1:][next_[:, 1:] == next_[:, :-1]] = -1
            fresh = ~seen[count, next_]
            seen[count, next_] = True
            found = np.where(fresh, cosine(next_), -2)
            best, sims = np.concatenate([best, next_], axis=1), np.concatenate([sims, found], axis=1)
            open_ = np.concatenate([open_, fresh], axis=1)
            if best.shape[1] > width:
                keep = np.argpartition(-sims, width - 1, axis=1)[:, :width]
                best, sims, open_ = (np.take_along_axis(x, keep, axis=1) for x in (best, sims, open_))
        return best, sims

    def search(self, queries: np.ndarray, least: float, width: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """For each query the places of the vectors found above ``least``: surely, and as far as single precision can tell.

        A query whose whole beam is that near lies in a large cluster, and is compared with all vectors at once.
        """
        for at in range(0, len(queries), _BATCH):
            some = queries[at : at + _BATCH].astype(np.float32)
            sims = some @ self.vectors[self.top].T
            start = self.top[np.argsort(-sims, axis=1)[:, :4]]
            for links in self.levels[-2:0:-1]:
                best, sims = self._beam(links, some, start, 2 * _LINKS)
                start = np.take_along_axis(best, np.argsort(-sims, axis=1)[:, :8], axis=1)
            best, sims = self._beam(self.levels[0], some, start, width)
            near = sims >= least - _ROUNDING
            crowded = near.all(axis=1)
            whole = iter(some[crowded] @ self.vectors.T)
            for query, places, close, full in zip(some, best, near, crowded):
                if full:
                    cosines = next(whole)
                    sure = cosines >= least + _ROUNDING
                    yield np.flatnonzero(sure), np.flatnonzero((cosines >= least - _ROUNDING) & ~sure)
                else:
                    yield places[:0], self._spread(query, places[close], least - _ROUNDING) if close.any() else places[:0]

    def _spread(self, query: np.ndarray, found: np.ndarray, least: float) -> np.ndarray:
        inside = set(found.tolist())
        seen, edge = set(inside), found
        while len(edge):
            around = [x for x in set(self.levels[0][edge].ravel().tolist()) - seen if x >= 0]
            seen.update(around)
            around = np.array(around, dtype=np.int64)
            edge = around[self.vectors[around] @ query >= least]
            inside.update(edge.tolist())
        return np.array(sorted(inside), dtype=np.int64)

    def audited_width(self, least: float) -> int:
        """The narrowest beam, in powers of two, that finds enough neighbours of disturbed copies of some vectors."""
        random = np.random.default_rng(7)
        some = self.vectors[random.choice(len(self.vectors), min(_BATCH, len(self.vectors)), replace=False)]
        noise = random.standard_normal(some.shape)
        noise *= np.sqrt(1 / (least + (1 - least) / 4) ** 2 - 1) / np.linalg.norm(noise, axis=1, keepdims=True)
        queries = some + noise
        queries /= np.linalg.norm(queries, axis=1, keepdims=True)
        truth = queries.astype(np.float32) @ self.vectors.T >= least
        if not truth.any():
            return 2 * _LINKS
        width = 2 * _LINKS
        while width < len(self.vectors):
            found = [truth[i, x].sum() + truth[i, y].sum() for i, (x, y) in enumerate(self.search(queries, least, width))]
            # Every query counts alike, so a large cluster can't hide what is missed elsewhere.
            if np.mean(np.array(found) / np.maximum(truth.sum(axis=1), 1), where=truth.any(axis=1)) >= _RECALL:
                break
            width *= 2
        return width


def _matrix(table: pa.Table) -> np.ndarray:
    flat = table["vector"].combine_chunks().flatten().to_numpy()
    return flat.reshape(len(table), -1)


def _searching(least: float):
    def search(shard: pa.Table, queries: pa.Table) -> pa.Table:
        """Numbers of links per vector; and, with ``to``, links that connect what all of them connect."""
        order = np.argsort(shard["key"].to_numpy(), kind="stable")
        exact, keys = _matrix(shard)[order], shard["key"].to_numpy()[order]
        world = SmallWorld(exact)
        own, wanted, guests = queries["key"].to_numpy(), _matrix(queries), queries["guest"].to_numpy()
        counts, links, met = [], [], np.zeros(len(keys), dtype=np.int64)
        part = np.arange(len(keys))  # vectors known to be connected share a number
        for key, guest, query, (sure, open_) in zip(own, guests, wanted, world.search(wanted, least, world.audited_width(least))):
            places = np.concatenate([sure, open_[exact[open_] @ query >= least]]) if len(open_) else sure
            if guest:
                met[places] += 1
            places = places[keys[places] != key]
            counts.append(len(places))
            # One link to each connected part says as much as all links.
            parts, first = np.unique(part[places], return_index=True)
            links.extend((key, keys[x]) for x in places[first])
            if len(parts) > 1:
                part[np.isin(part, parts)] = parts[0]
        own, counts = np.concatenate([own, keys]), np.concatenate([counts, met]).astype(np.int64)
        tree = np.array(links, dtype=np.int64).reshape(-1, 2)
        some = np.flatnonzero(counts)
        return pa.table(
            {
                "key": pa.array(np.concatenate([own[some], tree[:, 0]])),
                "n": pa.array(np.concatenate([counts[some], np.zeros(len(tree), dtype=np.int64)])),
                "to": pa.concat_arrays([pa.nulls(len(some), pa.int64()), pa.array(tree[:, 1])]),
            }
        )

    return search


def similar_vectors(vectors: DataFrame, least: float = 0.95) -> DataFrame:
    """``vec_id, n_links, component_id, kept`` of every vector, one row per input row.

    ``vectors`` has ``vec_id`` and ``embedding``; other columns are ignored.
    Vectors link when their cosine in double precision is ``least`` or more.
    ``component_id`` is the smallest ``vec_id`` reachable by links, and ``kept``
    says that it is the vector's own.  A vector that is NULL, all zero, or
    holds NULL or non-finite components links with nothing, and neither do
    vectors of different lengths with each other.  Rows that repeat an id are vectors of their own.  An empty table
    gives an empty result.
    """
    numbers = F.transform("embedding", lambda x: x.cast("double"))
    rows = saved(vectors.select(F.monotonically_increasing_id().alias("key"), "vec_id", numbers.alias("v")), "vectors")
    # Components are divided by the largest one first, since squares of very large or small ones have no double.
    peak = F.array_max(F.transform("v", lambda x: F.abs(x)))
    scaled = rows.withColumn("peak", peak).where("peak > 0 AND peak < double('infinity')")
    scaled = scaled.withColumn("v", F.transform("v", lambda x: x / F.col("peak")))
    norm = F.sqrt(F.aggregate("v", F.lit(0.0), lambda a, x: a + x * x))
    sound = scaled.withColumn("norm", norm).where("norm > 0")
    unit = F.transform("v", lambda x: x / F.col("norm")).alias("vector")
    units = saved(sound.select("key", F.size("v").alias("length"), unit), "units")
    sizes = {r["length"]: r["count"] for r in units.groupBy("length").count().collect()}

    parts = lambda rows: F.ceil(F.col("total") / rows).cast("int")
    total = F.coalesce(*[F.when(F.col("length") == k, n) for k, n in sizes.items()], F.lit(1))
    dealt = lambda rows, salt: F.pmod(F.xxhash64("key", F.lit(salt)), parts(rows)).cast("int")
    spread = units.withColumn("total", total)
    every_part = F.explode(F.sequence(F.lit(0), parts(_QUERY_ROWS) - 1)).alias("part")
    shards = spread.select("length", dealt(SHARD_ROWS, "shard").alias("shard"), "key", "vector", every_part)
    ahead = F.pmod(F.col("shard") - F.col("home"), parts(SHARD_ROWS))  # each two shards meet one way only
    queries = (
        spread.withColumns({"home": dealt(SHARD_ROWS, "shard"), "part": dealt(_QUERY_ROWS, "query")})
        .withColumn("shard", F.explode(F.sequence(F.lit(0), parts(SHARD_ROWS) - 1)))
        .where((2 * ahead < parts(SHARD_ROWS)) | ((2 * ahead == parts(SHARD_ROWS)) & (F.col("home") < F.col("shard"))))
        .select("length", "shard", "part", "key", "vector", (F.col("home") != F.col("shard")).alias("guest"))
    )
    queries = queries.toDF(*queries.columns)
    keys = ("length", "shard", "part")
    found = shards.groupBy(*keys).cogroup(queries.groupBy(*keys)).applyInArrow(_searching(least), "key bigint, n bigint, to bigint")
    found = saved(found, "links")

    counts = found.where("to IS NULL").groupBy("key").agg(F.sum("n").alias("n_links"))
    groups = components(found.where("to IS NOT NULL").select("key", "to")).withColumnRenamed("node", "key")
    named = rows.select("key", "vec_id").join(groups, "key", "left").withColumn("component", F.coalesce("component", "key"))
    smallest = named.groupBy("component").agg(F.min("vec_id").alias("component_id"))
    return (
        named.join(smallest, "component")
        .join(counts, "key", "left")
        .select("vec_id", F.coalesce("n_links", F.lit(0)).cast("bigint").alias("n_links"), "component_id")
        .withColumn("kept", F.col("vec_id").eqNullSafe(F.col("component_id")))
    )
