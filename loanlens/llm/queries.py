"""Jobs over a folder of tables: each applies one operator to its whole table."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from loanlens.llm.exact_dedup import exact_duplicates
from loanlens.llm.language_id import fit_languages, language_sample, with_language
from loanlens.llm.license_scan import fit_license_model, license_notices
from loanlens.llm.packing import packed_documents
from loanlens.llm.piece_sampling import with_decoded_text, with_sampled_pieces
from loanlens.llm.quality_classifier import ByteNetwork, fit_network, labelled_sample, with_quality_score
from loanlens.llm.quality_rules import judged_documents
from loanlens.llm.secret_scan import BASE_KINDS, find_secrets, span_list
from loanlens.llm.simhash_dedup import near_duplicates
from loanlens.llm.token_alignment import alignment_statistics
from loanlens.llm.token_counts import token_total, with_prefix_counts

TOKEN_LIMIT = 4096


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bytes and tokens of each document, and whether it exceeds the usual context of 4096 tokens."""
    docs = with_prefix_counts(table(spark, data_dir, "documents"))
    total = token_total(F.col("prefix_tokens")).cast("long")
    return docs.select("doc_id", F.octet_length(F.coalesce("text", F.lit(""))).cast("long").alias("n_bytes"),
                       total.alias("n_tokens")).withColumn("over_limit", F.col("n_tokens") > TOKEN_LIMIT)


def sampled_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """A sampled segmentation of each document, decoded again to show that nothing is lost."""
    docs = with_decoded_text(with_sampled_pieces(table(spark, data_dir, "documents")))
    return docs.select("doc_id", F.size("piece_ids").cast("long").alias("n_pieces"), "piece_ids",
                       (F.col("decoded") == F.coalesce("text", F.lit(""))).alias("restored"))


def held_out(doc_id: str = "doc_id") -> Column:
    """A fixed third of the documents, whose labels are never learned from."""
    return F.crc32(F.col(doc_id).cast("string")) % 3 == 1


def fitted_quality_network(docs: DataFrame, labels: DataFrame) -> ByteNetwork:
    return fit_network(*labelled_sample(docs, labels.where(~held_out())))


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """The chance that each document is of good quality."""
    docs = table(spark, data_dir, "documents")
    network = fitted_quality_network(docs, table(spark, data_dir, "labels"))
    return with_quality_score(docs, network).select(
        "doc_id", held_out().alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def exact_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document's group of texts equal but for white space, and the one that stays."""
    return exact_duplicates(table(spark, data_dir, "documents"))


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts, places and a digest of the credentials in each document."""
    found = find_secrets(table(spark, data_dir, "documents"))
    counts = [count_of(kind).alias(f"n_{kind}") for kind in BASE_KINDS]
    base = F.filter("spans", lambda s: s["kind"].isin(*BASE_KINDS))
    return found.select("doc_id", *counts, F.sha2(span_list(base), 256).alias("base_sha256"), span_list(F.col("spans")).alias("spans"))


def count_of(kind: str) -> Column:
    return F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long")


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """The licence notices in all documents, one row each."""
    docs = table(spark, data_dir, "documents")
    return license_notices(docs, fit_license_model(docs))


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents as token pieces, each with its place in a sequence of 2048 tokens."""
    return packed_documents(table(spark, data_dir, "documents"))


def rule_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rule statistics of each document and whether it stays."""
    return judged_documents(table(spark, data_dir, "documents")).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "distance")


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document's SimHash fingerprint and its group of near-duplicates."""
    found = near_duplicates(table(spark, data_dir, "documents"))
    return found.withColumn("fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The likeliest language of each document, judged by its text alone."""
    docs = table(spark, data_dir, "documents")
    model = fit_languages(language_sample(docs.where(~held_out())))
    return with_language(docs, model, score="score").select("doc_id", held_out().alias("held_out"), "lang_pred", "score")


def aligned_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """How each document's tokens under two vocabularies correspond, and how usual its links are in the corpus."""
    return alignment_statistics(table(spark, data_dir, "documents")).withColumnsRenamed({"n_first": "n_a", "n_second": "n_b"})
