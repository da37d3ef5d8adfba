"""The training-data operators applied to the tables of one folder.

Each job is a function of ``(spark, folder)`` and returns a DataFrame.
"""

from __future__ import annotations

import os
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfspark.llm.boilerplate import drop_boilerplate
from shelfspark.llm.ctw import score_texts
from shelfspark.llm.interactions import filter_interactions
from shelfspark.llm.mixture import mix
from shelfspark.llm.overlap import similar_texts
from shelfspark.llm.packing import pack
from shelfspark.llm.quality import BASE, POLICIES, fails, ledger
from shelfspark.llm.quantize import quantize
from shelfspark.llm.secrets import find_secrets
from shelfspark.llm.toxicity import nearest_examples, score_toxicity
from shelfspark.llm.vectors import similar_vectors
from shelfspark.llm.webtext import extract_text
from shelfspark.llm.words import word_count
from shelfspark.sources.tables import read_table


def judge_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality measurements and failure bits of every document, with the verdict of the newest policy."""
    rows = ledger(read_table(spark, folder, "documents"))
    return rows.select("*", fails(BASE).alias("base_failed"), (~fails(POLICIES[max(POLICIES)])).alias("kept"))


def clean_site_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Documents without the lines that are boilerplate on their source."""
    docs = read_table(spark, folder, "documents").select("doc_id", "source", "text")
    return drop_boilerplate(docs).select("doc_id", "source", "n_lines", "n_dropped", "text")


def mix_sources(spark: SparkSession, folder: str) -> DataFrame:
    """Words taken from each document when sources weigh 3, 1, 2, repeating, and share 150% of all words."""
    docs = read_table(spark, folder, "documents")
    sizes = docs.select("doc_id", "source", word_count(F.col("text")).alias("size"))
    return mix(sizes, weights=(3, 1, 2), share=1.5).drop("source")


def tokenizer_json(name: str = "byte_bpe_50k.json", folder: str | None = None) -> str:
    """A tokenizer file's text, from ``folder`` or the folder that TOKENIZER_DIR names."""
    return Path(folder or os.environ["TOKENIZER_DIR"], name).read_text(encoding="utf-8")


def pack_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """All documents as token pieces placed in sequences of at most 2048 tokens."""
    return pack(read_table(spark, folder, "documents"), tokenizer_json())


def extract_articles(spark: SparkSession, folder: str) -> DataFrame:
    """Main text of every web page."""
    return extract_text(read_table(spark, folder, "pages"))


def fold(parts: int) -> Column:
    """Number from 0 to ``parts - 1`` that a document's id falls on, for held-out tests."""
    return F.crc32(F.col("doc_id").cast("string")) % parts


def score_documents_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of every document, learned from the labels outside fold 0 of 5."""
    docs, labels = read_table(spark, folder, "documents"), read_table(spark, folder, "labels")
    scores = score_toxicity(docs, nearest_examples(docs, labels, learn=fold(5) != 0))
    return scores.select("doc_id", F.coalesce(fold(5) == 0, F.lit(False)).alias("held_out"), "score", "predicted", "evidence")


def group_similar_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Documents with the class of texts that their shingles overlap with by 90% or more."""
    return similar_texts(read_table(spark, folder, "documents"))


def score_documents_by_model(spark: SparkSession, folder: str) -> DataFrame:
    """Probability of every document by models learned outside fold 2 of 7."""
    held_out = F.coalesce(fold(7) == 2, F.lit(False))
    scores = score_texts(read_table(spark, folder, "documents"), learn=~held_out)
    return scores.withColumn("held_out", held_out)


def group_similar_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Embeddings with the number of vectors at a cosine of 0.95 or more, and the group these links make."""
    return similar_vectors(read_table(spark, folder, "embeddings"))


def compress_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Embeddings as four one-byte codes, with their errors and the codebooks' digest."""
    return quantize(read_table(spark, folder, "embeddings"))


def locate_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Spans of credentials in every document; each document is a repository and its source the owner."""
    found = find_secrets(read_table(spark, folder, "documents"), repository="doc_id", owner="source")
    return found.select("doc_id", "n_assign", "n_access", "n_hex", F.sha2("strict", 256).alias("base_sha256"), "spans", "live")


def audit_filters(spark: SparkSession, folder: str) -> DataFrame:
    """What each quality filter removes in every order of the filters, per source."""
    return filter_interactions(read_table(spark, folder, "documents"), read_table(spark, folder, "labels"))
