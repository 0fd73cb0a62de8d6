"""From raw documents to token ids, stage by stage.

Each stage takes the documents that the one before it kept and returns documents
with the same columns; the last returns their token ids. Between stages the
documents are written as Parquet in the shared checkpoint folder, so a lost
executor costs at most one stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from caseflow.llm import decontamination, near_duplicates, pieces, quality_rules, secrets
from caseflow.llm.words import stored
from caseflow.sources.tables import read_table


def filter_quality(spark: SparkSession, documents: DataFrame, root: str) -> DataFrame:
    """Drop documents that the quality rules reject."""
    return quality_rules.keep_good_documents(documents)


def drop_near_duplicates(spark: SparkSession, documents: DataFrame, root: str) -> DataFrame:
    """Keep one document of each group of near-duplicates."""
    return near_duplicates.keep_one_per_group(documents)


def drop_benchmark_passages(spark: SparkSession, documents: DataFrame, root: str) -> DataFrame:
    """Drop documents with passages of the benchmark."""
    return decontamination.remove_contaminated(documents, read_table(spark, root, "benchmark"))


def redact_secrets(spark: SparkSession, documents: DataFrame, root: str) -> DataFrame:
    """Replace secrets in the texts, and count their characters again."""
    clean = secrets.redact_secrets(documents)
    return clean.withColumn("n_chars", F.length("text").cast(clean.schema["n_chars"].dataType)) if "n_chars" in clean.columns else clean


def encode_texts(spark: SparkSession, documents: DataFrame, root: str) -> DataFrame:
    """Token ids of the documents that are left."""
    return pieces.encode_documents(documents, pieces.read_model())


STAGES = [
    ("quality rules", filter_quality),
    ("near-duplicates", drop_near_duplicates),
    ("benchmark passages", drop_benchmark_passages),
    ("secrets", redact_secrets),
    ("token ids", encode_texts),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    documents = read_table(spark, root, "documents")
    for name, stage in STAGES:
        documents = stored(stage(spark, documents, root), name.replace(" ", "-"))
    return documents
