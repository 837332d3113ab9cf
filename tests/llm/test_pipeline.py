import hashlib

import pytest
from pyspark.sql import functions as F

import corpus_pipeline

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def test_odd_documents_pass_all_stages(spark, odd):
    docs = spark.read.parquet(f"{odd}/documents.parquet")
    packed = corpus_pipeline.run(spark, odd)
    assert packed.count() == packed.select("doc_id", "start").distinct().count() > 0
    assert packed.join(docs, "doc_id", "left_anti").count() == 0 and packed.agg(F.max(F.col("offset") + F.col("length"))).first()[0] <= 2048


@pytest.mark.parametrize("name, stage", corpus_pipeline.STAGES[1:4])
def test_stages_keep_columns_and_clean_texts(spark, odd, name, stage):
    words = [hashlib.sha256(str(i).encode()).hexdigest()[:5] for i in range(900)]
    texts = [" ".join(words[i * 300:(i + 1) * 300]) for i in range(3)]
    rows = [(i, t, "en", None, len(t)) for i, t in enumerate(texts)] + [(9, texts[0], "en", "web", len(texts[0]))]
    docs = spark.createDataFrame(rows, SCHEMA)
    kept = stage(spark, docs, odd)
    assert kept.columns == docs.columns and {r["text"] for r in kept.collect()} == set(texts)
    assert kept.count() == (4 if name == "secret scan" else 3)


def test_no_documents(spark, odd, tmp_path):
    spark.createDataFrame([], SCHEMA).write.parquet(str(tmp_path / "documents.parquet"))
    spark.read.parquet(f"{odd}/labels.parquet").where("false").write.parquet(str(tmp_path / "labels.parquet"))
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0
