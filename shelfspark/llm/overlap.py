"""Groups of texts whose word shingles overlap, by an exact similarity join.

Two texts link when the Jaccard similarity of their sets of word shingles
reaches a threshold.  The join keeps a token-group matrix: similar sets are put
into groups, each with the union of its tokens, kept as a bit map.  How much of a set lies in that
union bounds its overlap with every member, so only groups that pass the bound
are opened: only then do the tokens of the sets in question travel.

Which groups a set meets follows from blocks.  The hash range is cut into more
ranges than two linked sets may differ in tokens, so linked sets agree on all
tokens of some range, and only sets with an equal block meet at all.  A
passage that many texts share rarely fills a block.

Every link between different sets is found.  Equal sets are compared once and
count as often as they occur.  Since links grow with the square of a group of
similar texts, tasks return numbers of links, and only as many links as
connect the same texts.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfspark.operators.graph import components
from shelfspark.llm.hashing import WordHasher, mix
from shelfspark.plans.workspace import saved

_GROUP_TOKENS = 1 << 17  # tokens of a group's members
_GROUP_QUERIES = 1 << 9  # sets compared with a group in one task
_LARGE_BLOCK = 1 << 8  # sets of one batch that make a block a large one


def shingles(words: np.ndarray, width: int) -> np.ndarray:
    """The sorted set of hashes of each ``width`` words in a row, from a text's word hashes; a shorter text is one shingle."""
    n = len(words)
    if not n:
        return words
    size = min(n, width)
    out = np.full(n - size + 1, size, dtype=np.uint64)
    for i in range(size):
        out = mix(out * np.uint64(0xD6E8FEB86659FD93) + words[i : n - size + 1 + i])
    return np.unique(out)


def linked(common: int | Column, a: int | Column, b: int | Column, percent: int):
    """Whether sets of sizes ``a`` and ``b`` with ``common`` shared tokens are similar enough."""
    return 100 * common >= percent * (a + b - common)


def set_hash(tokens: np.ndarray) -> np.uint64:
    """Identity of a set of tokens."""
    return mix(np.array([np.sum(mix(tokens), dtype=np.uint64)]) + np.uint64(len(tokens)))[0]


class Blocks:
    """Hashes of the blocks of a set, such that linked sets have at least one in common.

    Sizes fall into classes.  Sets of a class differ from linked ones up to
    its largest size in at most ``k`` tokens, and are cut into ``k + 1`` ranges.  A set also
    takes part in the next class when a linked set can be that large.  Empty
    ranges say nothing; a set with too few others adds its smallest tokens, of which linked sets share one.
    """

    def __init__(self, percent: int):
        self.percent = percent
        self.tops = [1]
        while self.tops[-1] < 1 << 40:
            self.tops.append(max(self.tops[-1] + 1, self.tops[-1] * 3 // 2))

    def differing(self, a: int, b: int) -> int:
        return (a + b) * (100 - self.percent) // (100 + self.percent)

    def __call__(self, tokens: np.ndarray) -> np.ndarray:
        n = len(tokens)
        largest = n * 100 // self.percent
        first, last = np.searchsorted(self.tops, [n, largest])
        sums = np.concatenate([[np.uint64(0)], np.cumsum(mix(tokens))])
        out = []
        for rank in range(first, last + 1):
            top = self.tops[rank]
            count = self.differing(top, top) + 1
            step = (1 << 64) // count
            edges = np.searchsorted(tokens, np.array([i * step for i in range(1, count)], dtype=np.uint64))
            edges = np.concatenate([[0], edges, [n]])
            full = np.flatnonzero(np.diff(edges))
            blocks = sums[edges[full + 1]] - sums[edges[full]]
            out.append(mix(blocks + (full.astype(np.uint64) << np.uint64(8)) + np.uint64(rank)))
            if len(full) <= self.differing(n, min(top, largest)):
                out.append(mix(tokens[: n - -(-n * self.percent // 100) + 1] + np.uint64(rank)))
        return np.concatenate(out)


def _sets(docs: DataFrame, width: int) -> DataFrame:
    """``doc_id, text_id, size, set_id, sketch`` of each document; equal sets have equal ids."""

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher = WordHasher()
        for batch in batches:
            sets = [shingles(hasher(x.as_py()), width) for x in batch["text"]]
            ids = np.array([set_hash(x) for x in sets], dtype=np.uint64).view(np.int64)
            columns = [batch["doc_id"], batch["text_id"], pa.array([len(x) for x in sets], pa.int64()), pa.array(ids)]
            columns.append(pa.array([sketch(x) for x in sets], pa.binary()))
            yield pa.RecordBatch.from_arrays(columns, names=["doc_id", "text_id", "size", "set_id", "sketch"])

    kinds = "doc_id bigint, text_id bigint, size bigint, set_id bigint, sketch binary"
    return docs.select("doc_id", F.xxhash64("text").alias("text_id"), "text").mapInArrow(rows, kinds)


def _blocks(docs: DataFrame, percent: int, width: int) -> DataFrame:
    """``block, set_id, least`` of every set's blocks, each set once per batch of texts.

    A block that very many sets of one batch share needs no other proof that sets meet in it.  Its
    rows come with ``least``, the smallest of these sets, and only two of them also without, for the sets
    of other batches to meet; so no task gathers a block of a large group of similar texts.
    """

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher, blocks_of = WordHasher(), Blocks(percent)
        for batch in batches:
            sets = {}
            for text in batch["text"]:
                tokens = shingles(hasher(text.as_py()), width)
                if len(tokens):
                    sets.setdefault(set_hash(tokens), tokens)
            found = [np.unique(blocks_of(tokens)) for tokens in sets.values()]
            owners = np.repeat(np.array(list(sets), dtype=np.uint64).view(np.int64), [len(x) for x in found])
            blocks = np.concatenate([np.empty(0, dtype=np.uint64), *found]).view(np.int64)
            order = np.lexsort((owners, blocks))
            blocks, owners = blocks[order], owners[order]
            first = np.flatnonzero(np.diff(blocks, prepend=blocks[:1] - 1)) if len(blocks) else np.empty(0, dtype=int)
            counts = np.diff(first, append=len(blocks))
            large = np.repeat(counts > _LARGE_BLOCK, counts)
            least = np.repeat(owners[first], counts)
            alone = ~large | (np.arange(len(blocks)) - np.repeat(first, counts) < 2)
            columns = [np.concatenate([x[alone], x[large]]) for x in (blocks, owners)]
            smallest = pa.concat_arrays([pa.nulls(int(alone.sum()), pa.int64()), pa.array(least[large], pa.int64())])
            yield pa.RecordBatch.from_arrays([*map(pa.array, columns), smallest], names=["block", "set_id", "least"])

    return docs.select("text").mapInArrow(rows, "block bigint, set_id bigint, least bigint")


def _tokens(docs: DataFrame, width: int) -> DataFrame:
    """``set_id, copies, size, tokens`` of documents that come with their set's id and number of copies."""

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher = WordHasher()
        for batch in batches:
            found = [shingles(hasher(x.as_py()), width).view(np.int64) for x in batch["text"]]
            sizes, tokens = pa.array([len(x) for x in found], pa.int64()), pa.array(found, pa.list_(pa.int64()))
            columns = [batch["set_id"], batch["copies"], sizes, tokens]
            yield pa.RecordBatch.from_arrays(columns, names=["set_id", "copies", "size", "tokens"])

    kinds = "set_id bigint, copies bigint, size bigint, tokens array<bigint>"
    return docs.select("set_id", "copies", "text").mapInArrow(rows, kinds)


def _shared(blocks: DataFrame) -> DataFrame:
    """``block, set_id, least`` of the blocks that several sets have; ``least`` is the smallest of these sets, or of some of them."""
    same = Window.partitionBy("block")
    single = blocks.where("least IS NULL").select("block", "set_id", F.min("set_id").over(same).alias("least"), F.max("set_id").over(same).alias("_z"))
    return single.where("least <> _z").drop("_z").unionByName(blocks.where("least IS NOT NULL"))


def sketch(tokens: np.ndarray) -> bytes:
    """A bit map of a set's tokens, with two bits or more per token."""
    bits = max(64, 1 << (2 * len(tokens) - 1).bit_length())
    found = np.zeros(bits, dtype=np.uint8)
    found[tokens & np.uint64(bits - 1)] = 1
    return np.packbits(found, bitorder="little").tobytes()


def _folded(maps: np.ndarray, words: int) -> np.ndarray:
    """Bit maps, one per row, as the shorter ones that the same tokens give."""
    while maps.shape[1] > words:
        half = maps.shape[1] // 2
        maps = maps[:, :half] | maps[:, half:]
    return maps


def _by_length(sketches: pa.ChunkedArray) -> dict[int, tuple[np.ndarray, np.ndarray]]:
    """Places and bit maps of the sketches of each length."""
    found = [x.as_py() for x in sketches]
    lengths = np.array([len(x) for x in found])
    places = {n: np.flatnonzero(lengths == n) for n in np.unique(lengths)}
    return {n: (at, np.frombuffer(b"".join(found[i] for i in at), dtype=np.uint64).reshape(len(at), -1)) for n, at in places.items()}


def bound_groups(percent: int):
    """Which queries could link with a member of a group, and with which members, by the sketches of their tokens.

    Every bit that only one of two sketches has is a token that only one of the sets has.  The union of the members'
    sketches is tried first: a query with too many tokens outside it links with none of them.
    """

    def compare(queries: pa.Table, members: pa.Table) -> pa.Table:
        sizes, others = queries["size"].to_numpy(), members["size"].to_numpy()
        ids, other_ids = queries["set_id"].to_numpy(), members["set_id"].to_numpy()
        near, met = np.zeros(len(ids), dtype=bool), np.zeros(len(other_ids), dtype=bool)
        for mine in _by_length(queries["sketch"]).values():
            for theirs in _by_length(members["sketch"]).values():
                words = min(mine[1].shape[1], theirs[1].shape[1])
                maps, union = _folded(theirs[1], words), np.bitwise_or.reduce(_folded(theirs[1], words), axis=0)
                own = _folded(mine[1], words)
                outside = np.bitwise_count(own & ~union).sum(axis=1, dtype=np.int64)
                for i in np.flatnonzero(100 * outside <= (100 - percent) * sizes[mine[0]]):
                    q = mine[0][i]
                    total = sizes[q] + others[theirs[0]]
                    differing = np.bitwise_count(maps ^ own[i]).sum(axis=1, dtype=np.int64)
                    differing = np.maximum(differing, np.abs(sizes[q] - others[theirs[0]]))
                    close = ((100 + percent) * differing <= (100 - percent) * total) & (other_ids[theirs[0]] != ids[q])
                    near[q] |= close.any()
                    met[theirs[0][close]] = True
        group = (queries if len(ids) else members)["group"][0].as_py()
        found = np.concatenate([ids[near], other_ids[met]])
        guest = np.concatenate([queries["guest"].to_numpy()[near], np.zeros(met.sum(), dtype=bool)])
        columns = [pa.array([group] * len(found), pa.int64()), pa.array(found), pa.array(guest), pa.array(np.arange(len(found)) >= near.sum())]
        return pa.table(columns, names=["group", "set_id", "guest", "is_member"])

    return compare


def open_groups(percent: int):
    """Compares query sets with the members of one group, all of their tokens at once.

    Returns numbers of linked documents per set; and, with ``to``, links that connect what all of them connect.
    """

    def compare(queries: pa.Table, members: pa.Table) -> pa.Table:
        ids, sizes, copies = (members[c].to_numpy() for c in ("set_id", "size", "copies"))
        lists = members["tokens"].combine_chunks()
        tokens = lists.flatten().to_numpy()
        owner = np.repeat(np.arange(len(ids)), np.diff(lists.offsets.to_numpy()))
        order = np.argsort(tokens, kind="stable")
        tokens, owner = tokens[order], owner[order]
        part, met = np.arange(len(ids)), np.zeros(len(ids), dtype=np.int64)
        counts, links = [], []
        columns = (queries[c].to_pylist() for c in ("set_id", "size", "copies", "guest"))
        for query, size, times, guest, own in zip(*columns, queries["tokens"]):
            own = np.asarray(own.values)
            low, high = np.searchsorted(tokens, own), np.searchsorted(tokens, own, side="right")
            hits = np.concatenate([owner[:0], *[owner[a:b] for a, b in zip(low, high) if b > a]])
            common = np.bincount(hits, minlength=len(ids))
            near = np.flatnonzero(linked(common, size, sizes, percent) & (ids != query))
            if not len(near):
                continue
            counts.append((query, int(copies[near].sum())))
            if guest:  # sets of the group itself are queries, too, and count their own links
                met[near] += times
            parts, first = np.unique(part[near], return_index=True)
            links.extend((query, int(ids[i])) for i in near[first])
            if len(parts) > 1:
                part[np.isin(part, parts)] = parts[0]
        counts.extend((int(ids[i]), int(met[i])) for i in np.flatnonzero(met))
        rows = [(a, n, None) for a, n in counts] + [(a, 0, b) for a, b in links]
        return pa.table({c: pa.array([x[i] for x in rows], pa.int64()) for i, c in enumerate(("set_id", "n", "to"))})

    return compare


def _in_groups(queries: DataFrame, members: DataFrame, compare, schema: str) -> DataFrame:
    """Results of ``compare`` on the queries and members of every ``group``; many queries are dealt over tasks."""
    shares = queries.groupBy("group").agg(F.ceil(F.count(F.lit(1)) / _GROUP_QUERIES).cast("int").alias("shares"))
    queries = queries.join(shares, "group").withColumn("share", F.pmod(F.xxhash64("set_id"), F.col("shares")).cast("int"))
    members = members.join(shares, "group").withColumn("share", F.explode(F.sequence(F.lit(0), F.col("shares") - 1)))
    # New column identities, as both sides may come from the same table.
    queries, members = queries.toDF(*queries.columns), members.toDF(*members.columns)
    return queries.groupBy("group", "share").cogroup(members.groupBy("group", "share")).applyInArrow(compare, schema)


def _meetings(shared: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """``group, set_id, guest, is_member``: the sets to compare in each group, found through the token-group matrix.

    ``shared`` has the blocks that sets have in common, and ``sets`` has ``set_id, size, sketch``.  Sets that meet
    the same smallest set form a group, or several where they are many.
    """
    anchors = shared.groupBy("set_id").agg(F.min("least").alias("anchor"))
    placed = sets.join(anchors, "set_id")
    totals = placed.groupBy("anchor").agg(F.ceil(F.sum("size") / _GROUP_TOKENS).alias("parts"))
    group = F.xxhash64("anchor", F.pmod(F.xxhash64("set_id"), F.col("parts")))
    placed = saved(placed.join(totals, "anchor").withColumn("group", group).drop("anchor", "parts"), "groups")

    rows = shared.select("block", "set_id").join(placed.select("set_id", "group"), "set_id")
    matrix = rows.groupBy("block", F.col("group").alias("to_group")).agg(F.min("set_id").alias("low"), F.max("set_id").alias("high"))
    meets = rows.join(matrix, "block").where("group <= to_group AND (set_id <> low OR set_id <> high)")
    guest = (F.col("group") != F.col("to_group")).alias("guest")
    meets = saved(meets.select("set_id", guest, F.col("to_group").alias("group")).distinct(), "meets")
    queries = meets.join(placed.drop("group"), "set_id")
    return _in_groups(queries, placed, bound_groups(percent), "group bigint, set_id bigint, guest boolean, is_member boolean")


def _links(meetings: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """``set_id, n, to`` of all links between different sets (see ``open_groups``)."""
    queries = meetings.where("NOT is_member").select("group", "set_id", "guest").join(sets, "set_id")
    members = meetings.where("is_member").select("group", "set_id").distinct().join(sets, "set_id")
    return _in_groups(queries, members, open_groups(percent), "set_id bigint, n bigint, to bigint")


def similar_texts(docs: DataFrame, percent: int = 90, width: int = 3) -> DataFrame:
    """``doc_id, n_shingles, n_links, component_id`` of every document, one row per input row.

    ``docs`` has ``doc_id`` and ``text``; other columns are ignored.  Words are runs of characters
    other than ASCII white space, A-Z in lower case.  Documents link when
    their sets of shingles, ``width`` words each, have a Jaccard similarity of ``percent`` or more.
    ``n_links`` is the number of other documents that one links with, and ``component_id`` is
    the smallest ``doc_id`` reachable by links.  A text
    without words, NULL included, has 0 shingles and stays alone.  Different texts may share a ``doc_id`` or have none;
    a class without any id has the component NULL.  Sets and shingles compare by 64-bit hashes.
    """
    rows = saved(_sets(docs, width), "sets")
    known = rows.where("size > 0").groupBy("set_id").agg(
        F.min("doc_id").alias("doc_id"),
        F.min(F.struct("doc_id", "text_id")).alias("text"),
        F.count(F.lit(1)).alias("copies"),
    )
    known = saved(known, "distinct-sets")
    shared = saved(_shared(_blocks(docs, percent, width)), "shared-blocks")
    sketches = rows.join(shared.select("set_id").distinct(), "set_id", "left_semi").select("set_id", "size", "sketch").dropDuplicates(["set_id"])
    meetings = saved(_meetings(shared, sketches, percent), "meetings")

    # A set's text is found by its id and its hash, as ids may be NULL or stand for several texts.
    wanted = known.join(meetings.select("set_id").distinct(), "set_id").select("set_id", "copies", F.col("text").alias("_text"))
    same = F.col("doc_id").eqNullSafe(F.col("_text.doc_id")) & (F.xxhash64("text") == F.col("_text.text_id"))
    texts = docs.select("doc_id", "text").join(wanted, same).dropDuplicates(["set_id"])
    links = saved(_links(meetings, saved(_tokens(texts, width), "tokens"), percent), "links")
    found = components(links.where("to IS NOT NULL").select("set_id", "to"))
    counts = links.where("to IS NULL").groupBy(F.col("set_id").alias("_linked")).agg(F.sum("n").alias("n"))

    named = known.join(found, F.col("set_id") == F.col("node"), "left").join(counts, F.col("set_id") == F.col("_linked"), "left")
    n_links = F.col("copies") - 1 + F.coalesce("n", F.lit(0))
    named = named.select("set_id", "doc_id", n_links.alias("n_links"), F.coalesce("component", "set_id").alias("component"))
    smallest = named.groupBy("component").agg(F.min("doc_id").alias("component_id"))
    ids = named.join(smallest, "component").select(F.col("set_id").alias("_set"), "n_links", "component_id")
    full = rows.join(ids, (F.col("set_id") == F.col("_set")) & (F.col("size") > 0), "left")
    return full.select(
        "doc_id",
        F.col("size").alias("n_shingles"),
        F.coalesce("n_links", F.lit(0)).cast("bigint").alias("n_links"),
        F.coalesce("component_id", "doc_id").alias("component_id"),
    )
