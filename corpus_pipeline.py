"""Convert raw documents to packed training sequences: ``python corpus_pipeline.py CORPUS OUTPUT``.

Each stage takes the Spark session, the previous stage's output, and the corpus directory containing the labels
and benchmark items. All stages except the last preserve their input columns, regardless of column names.
Every stage processes texts of any length without truncation, accepts nulls in any column, and returns an empty
result for empty input.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import crc32

from chattrail.llm.corpus import Corpus
from chattrail.llm.decontamination import drop_contaminated
from chattrail.llm.dedup.jaccard import drop_near_duplicates
from chattrail.llm.packing.sequences import pack_documents
from chattrail.llm.quality.rules import drop_low_quality, learn_quality_rules
from chattrail.llm.secrets.forest import SecretForest
from chattrail.llm.secrets.scan import redact_secrets
from chattrail.llm.secrets.starter import generate_synthetic_findings
from chattrail.session import build_session
from chattrail.workspace import RollingCheckpoint


def keep_good_documents(
    spark: SparkSession, docs: DataFrame, corpus_dir: str
) -> DataFrame:
    """Drop documents that fail the base or learned quality rules, including null and empty texts. Keep duplicates."""
    return drop_low_quality(
        docs, learn_quality_rules(docs, Corpus(spark, corpus_dir).table("labels"))
    )


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, corpus_dir: str
) -> DataFrame:
    """Deduplicate at 80% Jaccard similarity of five-word shingles, keeping one row with the lowest ID per cluster."""
    return drop_near_duplicates(docs)


def keep_uncontaminated(
    spark: SparkSession, docs: DataFrame, corpus_dir: str
) -> DataFrame:
    """Drop documents in which 5% or more of the text overlaps benchmark items. Texts with no words are kept."""
    return drop_contaminated(docs, Corpus(spark, corpus_dir).table("benchmark"))


def mask_secrets(spark: SparkSession, docs: DataFrame, corpus_dir: str) -> DataFrame:
    """Redact secrets and update ``n_chars`` without dropping any rows. Null text stays null."""
    return redact_secrets(
        docs,
        SecretForest.train(generate_synthetic_findings(spark)),
        "source",
        length_column="n_chars",
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, corpus_dir: str) -> DataFrame:
    """Return one row per document chunk, with its token IDs and sequence position. Null text is treated as empty."""
    chunks = pack_documents(docs).withColumn("ids_crc32", crc32("ids"))
    return chunks.select(
        "doc_id",
        "piece",
        "start",
        "length",
        "ids_crc32",
        "sequence_id",
        "offset",
        "ids",
    )


STAGES = [
    ("quality_rules", keep_good_documents),
    ("near_duplicates", keep_one_of_each_group),
    ("decontamination", keep_uncontaminated),
    ("secret_scan", mask_secrets),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Apply all stages to the corpus documents, checkpointing each stage's output to Parquet."""
    docs = Corpus(spark, corpus_dir).table("documents")
    checkpoint = RollingCheckpoint()
    for _, stage in STAGES:
        docs = checkpoint.store(stage(spark, docs, corpus_dir))
    return docs


def main() -> None:
    parser = argparse.ArgumentParser(
        description="Clean a corpus and pack it into training sequences."
    )
    parser.add_argument(
        "corpus", help="folder with the Parquet tables documents, labels and benchmark"
    )
    parser.add_argument("output", help="new folder for the packed pieces")
    args = parser.parse_args()
    run(build_session(), args.corpus).write.parquet(args.output)


if __name__ == "__main__":
    main()
