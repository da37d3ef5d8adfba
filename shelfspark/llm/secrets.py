"""Credentials in texts, told from copied examples by how many owners have them.

Patterns find candidates.  Whether a candidate is a live secret can't be seen from its text: the key
of a tutorial looks like a real one.  But an example is copied by many, while
a real credential stays with its owner, in however many of that owner's repositories.  So the
hashes of all candidate values are counted over the whole corpus by distinct repositories
and owners.

Strict patterns (``STRICT``) always report their spans.  Wide patterns (``WIDE``), which match many harmless
strings too, report only values that few owners have.

Positions come from array functions: the pieces between matches and the matches
themselves alternate, so their lengths add up to every start.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfspark.plans.workspace import saved
from shelfspark.llm.skew import deal, frequent_keys, repeat

# Kind -> pattern, group that holds the value, and least length of that value.
STRICT = {
    "assign": (r"""(?i:(password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 6),
    "access": (r"AKIA[A-Z0-9]+", 0, 20),
    "hex": (r"[0-9a-f]{24,}", 0, 24),
}
# A run of key characters with a digit, a capital and a small letter.
WIDE = {
    "mixed": (
        r"(?<![A-Za-z0-9_-])(?=[A-Za-z_-]*+[0-9])(?=[a-z0-9_-]*+[A-Z])(?=[A-Z0-9_-]*+[a-z])[A-Za-z0-9_-]{20,}+",
        0,
        20,
    ),
}
KINDS = (*STRICT, *WIDE)
_SLICE = 256
_FOUND = "array<struct<start:int,kind:int,stop:int,value:bigint>>"


def _once(value: Column, use) -> Column:
    """``use(value)``, with ``value`` computed once however often, or in which inner function, it is read."""
    return F.get(F.transform(F.array(value), use), 0)


def _placed(pieces: Column, kind: int, least: int) -> Column:
    """Spans of alternating gaps and matches, which lie one after the other.

    Lengths are added up within slices of ``_SLICE`` pieces first, and then over
    the slices, so that a text of very many matches takes no quadratic time.
    """
    start = F.struct(F.lit(0).alias("at"), F.array().cast(_FOUND).alias("found"))

    def step(done: Column, piece: Column) -> Column:
        first = done["at"] + F.length(piece["gap"])
        stop = first + F.length(piece["match"])
        span = F.struct(first.alias("start"), F.lit(kind).alias("kind"), stop.alias("stop"), F.xxhash64(piece["value"]).alias("value"))
        found = F.when(F.length(piece["value"]) >= least, F.concat(done["found"], F.array(span))).otherwise(done["found"])
        return F.struct(stop.alias("at"), found.alias("found"))

    def move(part: Column, by: Column) -> Column:
        moved = lambda s: F.struct((s["start"] + by).alias("start"), s["kind"].alias("kind"), (s["stop"] + by).alias("stop"), s["value"].alias("value"))
        return F.transform(part["found"], moved)

    none = F.struct(F.lit(0).alias("at"), F.array().cast("array<int>").alias("before"))
    add = lambda done, part: F.struct((done["at"] + part["at"]).alias("at"), F.concat(done["before"], F.array(done["at"])).alias("before"))
    offsets = lambda parts: F.aggregate(parts, none, add, lambda done: done["before"])
    firsts = lambda all_: F.sequence(F.lit(1), F.size(all_), F.lit(_SLICE))
    slices = _once(pieces, lambda all_: F.transform(firsts(all_), lambda i: F.aggregate(F.slice(all_, i, _SLICE), start, step)))
    return F.flatten(_once(slices, lambda parts: F.zip_with(parts, offsets(parts), move)))


def _matches(text: str, kind: str) -> Column:
    """Spans of one kind in the column ``text``, leftmost first, without those whose value is too short.

    ``start`` and ``stop`` (exclusive) count code points; ``value`` is a hash of the matched value.
    """
    pattern, group, least = (STRICT | WIDE)[kind]
    whole = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    value = F.regexp_extract_all(text, F.lit(pattern), F.lit(group)) if group else whole
    pieces = F.arrays_zip(F.split(text, pattern, -1).alias("gap"), whole.alias("match"), value.alias("value"))
    # The last piece is the text after the last match and comes without a match.
    matched = F.filter(pieces, lambda p: p["match"].isNotNull())
    found = _placed(matched, KINDS.index(kind), least)
    return F.when(F.regexp_like(text, F.lit(pattern)), found).otherwise(F.array().cast(_FOUND))


def candidates(docs: DataFrame, repository: str, owner: str) -> DataFrame:
    """``row, doc_id, repository, owner, found`` of each document: all candidate spans in text order."""
    texts = docs.select(
        "doc_id", F.col(repository).alias("repository"), F.col(owner).alias("owner"), F.coalesce("text", F.lit("")).alias("text")
    )
    found = F.array_sort(F.concat(*[_matches("text", kind) for kind in KINDS]))
    return texts.select(F.monotonically_increasing_id().alias("row"), "doc_id", "repository", "owner", found.alias("found"))


def ownership(found: DataFrame) -> DataFrame:
    """``value, n, n_repositories, n_owners`` of every candidate value in the corpus; ``n`` counts its spans.

    NULL is a repository and an owner of its own.  Spans are counted within their repository and then within their owner
    first, so a value in a third of all texts gathers in no task.
    """
    spans = found.select("repository", "owner", F.explode("found.value").alias("value"))
    per_repository = spans.groupBy("value", "owner", "repository").agg(F.count(F.lit(1)).alias("n"))
    per_owner = per_repository.groupBy("value", "owner").agg(F.sum("n").alias("n"), F.count(F.lit(1)).alias("repositories"))
    return per_owner.groupBy("value").agg(
        F.sum("n").alias("n"), F.sum("repositories").alias("n_repositories"), F.count(F.lit(1)).alias("n_owners")
    )


def _listed(spans: Column) -> Column:
    names = F.array(*[F.lit(k) for k in KINDS])
    texts = F.transform(spans, lambda s: F.concat_ws(":", F.get(names, s["kind"]), s["start"].cast("string"), s["stop"].cast("string")))
    return F.array_join(texts, ",")


def find_secrets(docs: DataFrame, repository: str = "doc_id", owner: str = "source", max_owners: int = 2) -> DataFrame:
    """Secrets of every document, one row per input row.

    ``n_assign``, ``n_access`` and ``n_hex`` count the spans of the strict patterns, and ``strict`` lists them
    as ``kind:start:end`` (code points, end exclusive) in text order.  ``spans`` adds the wide
    pattern's spans whose value at most ``max_owners`` owners have.  ``live`` lists the spans of ``spans``
    with such a value, that is, without the widely copied examples.

    ``docs`` has ``doc_id``, ``text`` and the columns named by ``repository`` and ``owner``; other columns are
    ignored.  A NULL text counts as empty and has no spans.  An empty table gives an empty result.
    """
    found = saved(candidates(docs, repository, owner), "candidates")
    counts = saved(ownership(found), "ownership")
    frequent = saved(frequent_keys(counts, "value", "n"), "frequent-values")
    owned = repeat(counts.where(F.col("n_owners") <= max_owners).select("value"), frequent, "value")
    spans = deal(found.select("row", F.explode("found").alias("span")).withColumn("value", F.col("span.value")), frequent, "value", F.col("row"))
    # The spans of one text come together again, never more than the text holds.
    live = spans.join(owned, ["value", "_share"], "left_semi").groupBy(F.col("row").alias("_row")).agg(F.collect_list("span").alias("live"))

    is_strict = lambda s: s["kind"] < len(STRICT)
    joined = found.join(live, F.col("row") == F.col("_row"), "left").withColumns({
        "strict": F.filter("found", is_strict),
        "live": F.array_sort(F.coalesce("live", F.array().cast(_FOUND))),
    })
    number = lambda kind: F.size(F.filter("strict", lambda s: s["kind"] == KINDS.index(kind))).cast("bigint")
    return joined.select(
        "doc_id",
        *[number(kind).alias(f"n_{kind}") for kind in STRICT],
        _listed(F.col("strict")).alias("strict"),
        _listed(F.array_sort(F.concat("strict", F.filter("live", lambda s: ~is_strict(s))))).alias("spans"),
        _listed(F.col("live")).alias("live"),
    )
