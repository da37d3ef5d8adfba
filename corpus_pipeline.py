"""From raw documents to packed training sequences.

``STAGES`` lists the steps in order.  Each takes ``(spark, docs, folder)`` and works
on all documents the one before kept; all but the last return the columns of
``docs``.  ``run`` applies them to the documents of a folder, with every
result written to shared storage before the next step reads it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfspark.llm.boilerplate import drop_boilerplate
from shelfspark.llm.jobs import tokenizer_json
from shelfspark.llm.mixture import mix, repeats
from shelfspark.llm.overlap import similar_texts
from shelfspark.llm.packing import pack
from shelfspark.plans.workspace import saved
from shelfspark.llm.toxicity import drop_toxic, nearest_examples
from shelfspark.llm.words import word_count
from shelfspark.sources.tables import read_table


def without_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that score as clean, by the labels of the folder."""
    return drop_toxic(docs, nearest_examples(docs, read_table(spark, folder, "labels")))


def _with_row(docs: DataFrame, *columns: str) -> DataFrame:
    """``row``, a number of its own for every row of the stored table ``docs``, ``columns``, and the whole row as ``document``."""
    return docs.select(F.monotonically_increasing_id().alias("row"), *columns, F.struct(*docs.columns).alias("document"))


def without_boilerplate(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents without the lines common on their source; ``n_chars`` follows the text."""
    clean = drop_boilerplate(_with_row(docs, "source", "text"))
    new = {"text": F.col("text"), "n_chars": F.length("text").cast(docs.schema["n_chars"].dataType)}
    return clean.select(*[new.get(c, F.col("document")[c]).alias(c) for c in docs.columns])


def one_of_each_group(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Of each group of texts that share 80% of their five-word shingles, the document with the smallest id.

    Ids need not identify a document: different texts with the same id, or without one, count
    as different documents.  A NULL id comes last.
    """
    rows = _with_row(docs, "doc_id", "text")
    groups = similar_texts(rows.select(F.col("row").alias("doc_id"), "text"), percent=80, width=5)
    ids = rows.select("row", "doc_id").join(groups.select(F.col("doc_id").alias("row"), "component_id"), "row")
    order = F.struct(F.col("doc_id").isNull(), "doc_id", "row")
    first = saved(ids.groupBy("component_id").agg(F.min(order)["row"].alias("row")).select("row"), "first-of-groups")
    return rows.join(first, "row", "left_semi").select("document.*")


def mixed_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents as often as the mix of their sources takes them: not at all, once or twice.

    The choice follows from ids and texts alone, so it is the same in every run; rows equal in both are taken equally often.
    """
    key = F.xxhash64("doc_id", "text")
    sizes = docs.select(key.alias("doc_id"), "source", word_count(F.col("text")).alias("size"))
    taken = mix(sizes, weights=(3, 1, 2), share=1.5)
    times = taken.groupBy(F.col("doc_id").alias("key")).agg(F.max(repeats(F.col("taken"), F.col("size"))).alias("times"))
    rows = docs.select(key.alias("key"), F.struct(*docs.columns).alias("document")).join(times.where("times > 0"), "key")
    return rows.select("document", F.explode(F.sequence(F.lit(1), "times"))).select("document.*")


def packed(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Token pieces of the documents in sequences of at most 2048 tokens."""
    return pack(docs, tokenizer_json())


STAGES = [
    ("toxicity", without_toxic),
    ("line dedup", without_boilerplate),
    ("similar texts", one_of_each_group),
    ("source mixing", mixed_sources),
    ("packing", packed),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Packed sequences of all documents of ``folder`` that the stages keep."""
    docs = read_table(spark, folder, "documents")
    for name, stage in STAGES[:-1]:
        docs = saved(stage(spark, docs, folder), name.replace(" ", "-"))
    return STAGES[-1][1](spark, docs, folder)
