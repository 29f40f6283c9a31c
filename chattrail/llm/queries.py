"""Predefined queries that run each operator over a corpus folder with its production settings."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_join, crc32

from chattrail.llm.chat.events import transcripts_to_events
from chattrail.llm.chat.template import format_chats
from chattrail.llm.corpus import Corpus
from chattrail.llm.decontamination import find_contamination
from chattrail.llm.dedup.jaccard import jaccard_join
from chattrail.llm.dedup.sentences import remove_repeated_sentences
from chattrail.llm.dedup.suffixes import remove_repeated_strings
from chattrail.llm.licenses.catalog import generate_training_paragraphs
from chattrail.llm.licenses.classifier import LicenseClassifier
from chattrail.llm.licenses.scan import scan_licenses
from chattrail.llm.packing.sequences import CAPACITY, assign_sequences
from chattrail.llm.packing.tokens import tokenize_documents
from chattrail.llm.pii.replace import replace_personal_data
from chattrail.llm.quality.rules import evaluate_quality, learn_quality_rules
from chattrail.llm.secrets.forest import SecretForest
from chattrail.llm.secrets.scan import scan_secrets
from chattrail.llm.secrets.starter import generate_synthetic_findings

SURROGATE_KEY_OPTION = "spark.chattrail.surrogates.secret"

_DEMO_SURROGATE_KEY = "a public key, for trial runs only"


def formatted_chats(spark: SparkSession, folder: str) -> DataFrame:
    """Format conversations as training text with loss masks."""
    return format_chats(
        transcripts_to_events(Corpus(spark, folder).table("conversations"))
    )


def personal_data_surrogates(spark: SparkSession, folder: str) -> DataFrame:
    """Replace PII in each document with surrogates. Set ``SURROGATE_KEY_OPTION`` before publishing any output."""
    key = spark.conf.get(SURROGATE_KEY_OPTION, _DEMO_SURROGATE_KEY)
    return replace_personal_data(Corpus(spark, folder).table("documents"), key.encode())


def similar_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's near-duplicate group and link count, at 85% Jaccard similarity of four-word shingles."""
    return jaccard_join(
        Corpus(spark, folder).table("documents"), words=4, threshold=0.85
    )


def document_licenses(spark: SparkSession, folder: str) -> DataFrame:
    """Return the license families that each document declares."""
    docs = Corpus(spark, folder).table("documents")
    licenses = scan_licenses(
        docs, LicenseClassifier.train(generate_training_paragraphs(spark))
    )
    return licenses.withColumn("families", array_join("families", ","))


def packed_pieces(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document piece's position in the packed training sequences, with a checksum of its token ids."""
    pieces = tokenize_documents(Corpus(spark, folder).table("documents"), CAPACITY)
    return assign_sequences(pieces.withColumn("ids_crc32", crc32("ids")).drop("ids"))


def benchmark_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's overlap with benchmark items, with a digest of the matched item list."""
    corpus = Corpus(spark, folder)
    return find_contamination(
        corpus.table("documents"), corpus.table("benchmark")
    ).selectExpr(
        "doc_id",
        "n_words",
        "n_hit",
        "bigint(size(items)) AS n_items",
        "sha2(array_join(items, ','), 256) AS items_sha256",
        "contaminated",
    )


def document_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's secret count and redacted text, using the ``source`` column as its path."""
    docs = Corpus(spark, folder).table("documents")
    return scan_secrets(
        docs, SecretForest.train(generate_synthetic_findings(spark)), "source"
    )


def quality_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's base statistics and filter result, using rules learned from the corpus labels."""
    corpus = Corpus(spark, folder)
    docs = corpus.table("documents")
    return evaluate_quality(
        docs, learn_quality_rules(docs, corpus.table("labels"))
    ).select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
        "kept",
        "rule",
    )


def repeated_strings(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's overlap with 50-byte substrings of earlier ones, with a digest of the remaining text."""
    return remove_repeated_strings(Corpus(spark, folder).table("documents")).selectExpr(
        "doc_id",
        "n_bytes",
        "n_bytes - length(kept) AS n_removed",
        "bigint(size(removed)) AS n_spans",
        "sha2(kept, 256) AS kept_sha256",
    )


def repeated_sentences(spark: SparkSession, folder: str) -> DataFrame:
    """Deduplicate texts by removing sentence spans that occur earlier in the corpus."""
    return remove_repeated_sentences(Corpus(spark, folder).table("documents"))
