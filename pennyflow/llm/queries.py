"""The corpus operators applied to whole tables of a folder, with their production settings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pennyflow.llm import (alignment, fingerprints, html_text, mixing, near_duplicates, packing, secret_scan, substrings,
                           toxicity, url_filter, vector_search, word_windows)
from pennyflow.session import job_folder
from pennyflow.sources.tables import read_table


def compare_fingerprints(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprints of all documents before and after an edit, and how alike they are."""
    return fingerprints.compare_edited(read_table(spark, folder, "documents"))


def score_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of every document, by a model that a fifth of the labels is held out from.

    Held out are documents whose id, as text, has a CRC-32 divisible by 5.
    """
    documents = read_table(spark, folder, "documents")
    labels = read_table(spark, folder, "labels")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0, F.lit(False))
    model = toxicity.fit(documents, labels.where(~held_out))
    return (toxicity.score(documents.select("doc_id", "text"), model)
            .select("row.doc_id", "score").select("doc_id", held_out.alias("held_out"), "score",
                                                  (F.col("score") >= 0.5).cast("int").alias("predicted")))


def pack_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """All documents, tokenized and packed into sequences of 2,048 tokens."""
    return packing.pack_documents(read_table(spark, folder, "documents"))


def remove_repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of every document without passages of 50 bytes that an earlier one has."""
    return substrings.remove_repeats(read_table(spark, folder, "documents")).select(
        "doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def mix_sources(spark: SparkSession, folder: str) -> DataFrame:
    """Words that a mix of all sources takes from every document."""
    return mixing.mix(read_table(spark, folder, "documents"), keep=["doc_id"]).select("row.doc_id", "size", "source_size", "target", "taken")


def group_near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate group of every document, by fingerprints of three-word shingles."""
    return near_duplicates.near_duplicates(read_table(spark, folder, "documents"), shingle=3, distance=2)


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The ten nearest vectors of every hundredth one."""
    vectors = read_table(spark, folder, "embeddings")
    return vector_search.nearest(vectors, vectors.where("vec_id % 100 = 0"), k=10)


def judge_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Whether each page's url is allowed, by rules and by its host's reputation."""
    return url_filter.judge_urls(read_table(spark, folder, "pages"))


def extract_articles(spark: SparkSession, folder: str) -> DataFrame:
    """Main text of every page."""
    return html_text.extract_text(read_table(spark, folder, "pages"))


def find_secrets(spark: SparkSession, folder: str, ledger: str | None = None) -> DataFrame:
    """Secrets in every document: counts of each basic kind, and all spans.

    ``ledger`` is the folder of an earlier run's ledger, whose texts aren't scanned again;
    without it the ledger starts empty.
    """
    found = secret_scan.find_with_ledger(read_table(spark, folder, "documents"), ledger or job_folder(spark, "secrets"),
                                         keep=["doc_id"])
    base = F.filter("spans", lambda s: s["rank"] < len(secret_scan.BASE_RULES))
    counts = [secret_scan.count_of(rule, F.col("spans")).alias(f"n_{rule.kind}") for rule in secret_scan.BASE_RULES]
    return found.select("row.doc_id", *counts, F.sha2(secret_scan.described(base), 256).alias("base_sha256"),
                        secret_scan.described(F.col("spans")).alias("spans"))


def remove_repeated_words(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of every document without passages of 20 words that stand earlier."""
    return word_windows.remove_repeats(read_table(spark, folder, "documents")).select(
        "doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256"))


def align_tokenizers(spark: SparkSession, folder: str) -> DataFrame:
    """How the tokens of two tokenizers match in every document."""
    return alignment.compare_tokenizers(read_table(spark, folder, "documents"))
