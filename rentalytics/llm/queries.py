"""The corpus operators with production settings, as runnable (spark, root) functions.

``root`` is a folder that holds ``documents.parquet``, ``labels.parquet``,
``pages.parquet`` and ``benchmark.parquet``.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rentalytics.llm import (exact, fingerprints, html, merkle, packing, passages, search, secrets, simhash, suffixes,
                             tokens, toxicity)
from rentalytics.llm.text import lower_case
from rentalytics.operators.lineage import checkpoint_dir


def _documents(spark: SparkSession, root: str) -> DataFrame:
    return spark.read.parquet(f"{root}/documents.parquet")


def held_out(doc_id: str = "doc_id"):
    """True for the quarter of ids that no toxicity model learns from."""
    return F.crc32(F.col(doc_id).cast("string")) % 4 == 2


def toxicity_model(spark: SparkSession, root: str) -> toxicity.Model:
    labels = spark.read.parquet(f"{root}/labels.parquet").where(~held_out())
    return toxicity.fit(_documents(spark, root), labels)


def toxicity_scores(spark: SparkSession, root: str) -> DataFrame:
    """Toxicity of every document; ``predicted`` is 1 from a score of 0.3."""
    scored = toxicity.score(_documents(spark, root).select("doc_id", "text"), toxicity_model(spark, root))
    return scored.select("doc_id", held_out().alias("held_out"), "score",
                         (F.col("score") >= 0.3).cast("int").alias("predicted"))


def exact_copies(spark: SparkSession, root: str) -> DataFrame:
    """For every document, the one that stays for its text."""
    return exact.exact_groups(_documents(spark, root))


def simhash_components(spark: SparkSession, root: str) -> DataFrame:
    """SimHash fingerprint and near-duplicate group of every document."""
    return simhash.simhash_groups(_documents(spark, root), shingle=3, max_distance=2)


def packed_sequences(spark: SparkSession, root: str) -> DataFrame:
    """Where each piece of every document lies in the training sequences."""
    return packing.pack_documents(_documents(spark, root))


def secret_spans(spark: SparkSession, root: str) -> DataFrame:
    """Secrets in every document: counts by kind and their places."""
    return secrets.scan_secrets(_documents(spark, root))


def token_files(spark: SparkSession, root: str) -> DataFrame:
    """Write all documents as token ids, each ended by id 2, and list what the files hold."""
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), encoding="utf-8") as f:
        tokenizer = f.read()
    path = f"{checkpoint_dir(spark)}/tokens-{uuid.uuid4().hex}"
    tokens.write_tokens(_documents(spark, root), path, tokenizer, end_id=2)
    return tokens.token_index(spark, path)


def fingerprint_edits(spark: SparkSession, root: str) -> DataFrame:
    """Fingerprints of every document and of an edited version, with their likeness."""
    return fingerprints.edit_check(_documents(spark, root))


def page_text(spark: SparkSession, root: str) -> DataFrame:
    """Main text of every page."""
    return html.extract_text(spark.read.parquet(f"{root}/pages.parquet"))


def repeated_passages(spark: SparkSession, root: str) -> DataFrame:
    """Passages of at least 50 words that documents share with others."""
    return suffixes.repeated_passages(_documents(spark, root), passage=50)


def benchmark_neighbours(spark: SparkSession, root: str) -> DataFrame:
    """The 20 documents that match each benchmark item best, to find leaked test questions."""
    return search.search(_documents(spark, root), spark.read.parquet(f"{root}/benchmark.parquet"), k=20)


def manifest_check(spark: SparkSession, root: str) -> DataFrame:
    """The Merkle manifest of all documents, and whether it notices that a fifth of them lost their capital letters."""
    altered = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    return merkle.changed_versions(_documents(spark, root), altered, {"text": lower_case(F.col("text"))})


def passages_kept_once(spark: SparkSession, root: str) -> DataFrame:
    """What is left of every document once passages of 20 words that an earlier one holds are gone."""
    left = passages.drop_repeated_windows(_documents(spark, root), window=20)
    return left.select("doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256"))
