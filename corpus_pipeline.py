"""From raw documents to packed training sequences.

Each stage takes (spark, docs, data_dir), works on all rows its predecessor
kept, and returns the documents that go on; the last one returns the sequences.
``run`` writes every stage's result before the next one reads it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from loanlens.llm.exact_dedup import without_exact_duplicates
from loanlens.llm.packing import packed_documents
from loanlens.llm.quality_classifier import with_quality_score
from loanlens.llm.queries import fitted_quality_network, table
from loanlens.llm.secret_scan import without_secrets
from loanlens.llm.simhash_dedup import without_near_duplicates
from loanlens.llm.staging import staged


def drop_low_quality(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep the documents that the quality network takes for good ones."""
    network = fitted_quality_network(docs, table(spark, data_dir, "labels"))
    return with_quality_score(docs, network, into="quality_score").where("quality_score >= 0.5").select(*docs.columns)


def drop_exact_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each group of texts equal but for white space."""
    return without_exact_duplicates(docs)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each group of near-duplicates."""
    return without_near_duplicates(docs)


def mask_secrets(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Replace credentials in the texts by a mark."""
    return without_secrets(docs)


def pack(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Tokenise the documents and place them in sequences of 2048 tokens."""
    return packed_documents(docs)


STAGES = [
    ("quality classifier", drop_low_quality),
    ("exact dedup", drop_exact_duplicates),
    ("near dedup", drop_near_duplicates),
    ("secret scan", mask_secrets),
    ("packing", pack),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the documents in ``data_dir``."""
    docs = table(spark, data_dir, "documents")
    for name, stage in STAGES:
        docs = staged(stage(spark, docs, data_dir), name.replace(" ", "-"))
    return docs
