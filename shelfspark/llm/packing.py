"""Packing tokenized documents into fixed windows with little padding.

A document is cut into full windows and one remainder.  Remainders are packed by
minimum bin slack: a window takes the largest length left, and a subset-sum
dynamic program over a bitset finds the multiset of other lengths that comes
closest to filling the rest.  The same multiset then fills as many windows as the
lengths last for.

Only how often each length occurs matters to the plan, so it is made from a
table with at most one row per length below the window, whatever the size of
the corpus.  Documents find their place by their rank among equal lengths.
"""

from __future__ import annotations

import json
import re
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfspark.llm.prefix import with_sum_before
from shelfspark.plans.workspace import saved

PIECES = "doc_id bigint, start bigint, length bigint, ids_crc32 bigint, doc_tokens bigint"
PLACES = f"{PIECES}, sequence_id bigint, offset bigint"

# How a byte-level BPE splits a text before merging.
_SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


def byte_ranks(vocabulary: dict[str, int]) -> dict[bytes, int]:
    """Byte strings and ids of a byte-level vocabulary, whose tokens spell each byte as one printable character."""
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in printable]
    byte_of = {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(others)}
    return {bytes(map(byte_of.__getitem__, token)): i for token, i in vocabulary.items()}


_LONG_SPACE = re.compile(r"\s{10000}")


class Encoder:
    """Token ids of a text by the JSON file of a byte-level BPE tokenizer, as a uint32 array.

    Texts are encoded with the file's own ranks, several times faster than by the
    tokenizer itself; a text that holds a special token, or white space too long for the fast
    way's pattern, goes to the tokenizer.
    """

    def __init__(self, tokenizer_json: str):
        import tiktoken
        from tokenizers import Tokenizer

        parsed = json.loads(tokenizer_json)
        self.special = [x["content"] for x in parsed["added_tokens"]]
        ranks = byte_ranks({t: i for t, i in parsed["model"]["vocab"].items() if t not in self.special})
        self.tokenizer = Tokenizer.from_str(tokenizer_json)
        self.plain = tiktoken.Encoding("plain", pat_str=_SPLIT, mergeable_ranks=ranks, special_tokens={})

    def __call__(self, text: str) -> np.ndarray:
        if any(x in text for x in self.special) or _LONG_SPACE.search(text):
            return np.asarray(self.tokenizer.encode(text, add_special_tokens=False).ids, dtype="<u4")
        return self.plain.encode_to_numpy(text).astype("<u4", copy=False)


def cut(docs: DataFrame, tokenizer_json: str, window: int, end_id: int) -> DataFrame:
    """One row per piece (see ``PIECES``): full windows and the remainder of each document's ids and ``end_id``."""
    end = np.asarray([end_id], dtype="<u4")

    def pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = Encoder(tokenizer_json)
        for batch in batches:
            rows = []
            for doc_id, text in zip(batch["doc_id"].to_pylist(), batch["text"]):
                ids = np.concatenate([encode(text.as_py() or ""), end])
                n = len(ids)
                for start in range(0, n, window):
                    part = ids[start : start + window]
                    rows.append((doc_id, start, len(part), zlib.crc32(part), n))
            columns = [pa.array(c, pa.int64()) for c in zip(*rows)]
            if columns:
                yield pa.RecordBatch.from_arrays(columns, names=["doc_id", "start", "length", "ids_crc32", "doc_tokens"])

    return docs.select("doc_id", "text").mapInArrow(pieces, PIECES)


def fullest(counts: dict[int, int], room: int) -> dict[int, int]:
    """The multiset of available lengths whose sum is the largest within ``room``.

    Bit ``s`` of the bitset says that sum ``s`` can be reached.  Each length enters
    in powers of two of its count; the bitsets before each step lead back to the lengths used.
    """
    mask = (1 << (room + 1)) - 1
    reach, steps = 1, []
    for length in sorted(counts, reverse=True):
        left, share = min(counts[length], room // length), 1
        while left > 0:
            take = min(share, left)
            steps.append((length, take, reach))
            reach |= (reach << (length * take)) & mask
            left, share = left - take, share * 2
        if reach >> room:
            break
    at, used = reach.bit_length() - 1, {}
    for length, take, before in reversed(steps):
        if not before >> at & 1:
            used[length] = used.get(length, 0) + take
            at -= length * take
    return used


def plan(counts: dict[int, int], window: int) -> list[tuple[int, int, int, int, int, int]]:
    """Where pieces of each length go: ``(length, first_rank, copies, per_window, first_window, offset)`` rows.

    Pieces ``first_rank`` to ``first_rank + copies - 1`` of a length fill
    ``per_window`` places from ``offset`` on, in consecutive windows from ``first_window``.
    """
    left = {k: n for k, n in counts.items() if n > 0}
    done = dict.fromkeys(left, 0)
    rows, windows = [], 0
    while left:
        first = max(left)
        others = left | {first: left[first] - 1}
        used = fullest({k: n for k, n in others.items() if n and k <= window - first}, window - first)
        used[first] = used.get(first, 0) + 1
        times = min(left[k] // n for k, n in used.items())
        offset = 0
        for length, n in sorted(used.items(), reverse=True):
            rows.append((length, done[length], times * n, n, windows, offset))
            offset += length * n
            done[length] += times * n
            left[length] -= times * n
            if not left[length]:
                del left[length]
        windows += times
    return rows


def pack(docs: DataFrame, tokenizer_json: str, window: int = 2048, end_id: int = 1) -> DataFrame:
    """Every piece of every document with its sequence and offset there (see ``PLACES``).

    ``docs`` has ``doc_id`` and ``text``; other columns are ignored.  A NULL or
    empty text is one piece with ``end_id`` alone.  Repeated rows are packed
    each on their own.  An empty table gives an empty result.
    """
    pieces = saved(cut(docs, tokenizer_json, window, end_id), "pieces")
    counts = {r["length"]: r["count"] for r in pieces.groupBy("length").count().collect()}  # at most ``window`` rows
    places = np.array(sorted(plan(counts, window)), dtype=np.int64).reshape(-1, 6)

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        width = int(places[:, 1].max(initial=0)) + 1
        starts = places[:, 0].astype(object) * width + places[:, 1]  # length and rank as one ordered number
        starts = starts.astype(np.int64)
        for batch in batches:
            length, rank = (batch[c].to_numpy(zero_copy_only=False) for c in ("length", "_rank"))
            row = places[np.searchsorted(starts, length * width + np.minimum(rank, width - 1), side="right") - 1]
            nth = rank - row[:, 1]
            sequence, offset = row[:, 4] + nth // row[:, 3], row[:, 5] + nth % row[:, 3] * length
            columns = [batch[c] for c in ("doc_id", "start", "length", "ids_crc32", "doc_tokens")]
            yield pa.RecordBatch.from_arrays(
                [*columns, pa.array(sequence), pa.array(offset)], names=[x.split()[0] for x in PLACES.split(", ")]
            )

    ranked = with_sum_before(pieces, "length", F.lit(1), ["doc_id", "start", "ids_crc32"], "_rank")
    return ranked.mapInArrow(place, PLACES)
