import os
import random
import re
from collections import Counter

import numpy as np
from pyspark.sql import functions as F

from loanlens.llm import queries
from loanlens.llm.quality_classifier import chunked, fit_network, with_quality_score
from loanlens.llm.quality_rules import SIZE, distance, judged_documents, repeated_words, text_counts, unpacked


def test_chunks_cover_every_byte():
    for n in (0, 1, 511, 512, 513, 960, 5000):
        text = bytes(i % 251 + 1 for i in range(n))
        rows = chunked(text)
        assert b"".join([rows[0][:448].tobytes(), *(r[:448].tobytes() for r in rows[1:-1]), rows[-1][:512].tobytes() if len(rows) > 1 else rows[0][448:512].tobytes()]).startswith(text)


def test_held_out_documents_are_told_apart(spark, sf001):
    scored = queries.quality_scores(spark, sf001).join(queries.table(spark, sf001, "labels"), "doc_id").where("held_out and quality is not null")
    right = scored.agg(F.avg((F.col("predicted") == F.col("quality")).cast("int"))).first()[0]
    assert right > 0.97


def test_classifier_on_odd_texts_and_labels(spark, odd_docs, no_docs):
    for net in (fit_network([], []), fit_network([b"a"], [1]), fit_network([b"good text", b"###"], [1, 0], steps=5)):
        scores = [r["score"] for r in with_quality_score(odd_docs, net).collect()]
        assert len(scores) == 10 and all(0 <= s <= 1 for s in scores)
    assert with_quality_score(no_docs, net).count() == 0


def test_repeated_words_equal_counting_windows():
    draw = random.Random(1)
    for _ in range(300):
        words = [draw.choice([b"a", b"b", b"c"]) for _ in range(draw.randint(0, 60))]
        windows = [tuple(words[i:i + 8]) for i in range(len(words) - 7)]
        seen = Counter(windows)
        assert repeated_words(words) == len({i + k for i, w in enumerate(windows) if seen[w] > 1 for k in range(8)})
    assert text_counts("é #a\n\n b\nb\n b".encode()) == (5, 6, 1, 1, 0, 4, 0)


def test_outliers_go_and_ordinary_documents_stay(spark, odd_docs, no_docs):
    draw = random.Random(7)  # made-up texts: every tenth is littered with symbols
    texts = [" ".join("".join(draw.choices("abcdefgh", k=draw.randint(2, 8))) + ("##%" if i % 10 == 0 else "") for _ in range(80))
             for i in range(600)]
    rows = [(i, t, "en", "web" if i % 3 else None) for i, t in enumerate(texts)]
    found = judged_documents(spark.createDataFrame(rows, "doc_id long, text string, lang string, source string")).collect()
    assert {r["doc_id"] for r in found if not r["kept"]} == set(range(0, 600, 10))
    assert judged_documents(odd_docs).count() == 10 and judged_documents(no_docs).count() == 0


def test_symbols_stand_out_and_clean_documents_stay(spark, sf001):
    found = judged_documents(queries.table(spark, sf001, "documents")).join(queries.table(spark, sf001, "labels"), "doc_id", "left")
    sound = found.where("not base_failed").select("kept", "quality", (F.col("n_symbols") >= 0.05 * F.col("word_chars")).alias("littered")).collect()
    assert any(r["littered"] for r in sound) and not any(r["kept"] for r in sound if r["littered"])
    assert any(r["quality"] == 1 for r in sound) and all(r["kept"] for r in sound if r["quality"] == 1)


def test_distances_are_compiled_and_null_without_an_estimate(spark):
    numbers = [float(i % (SIZE + 1) == 0) for i in range(SIZE * SIZE)]
    estimates = spark.createDataFrame([("a", [1.0] * SIZE, numbers)], "level string, centre array<double>, precision array<double>")
    rows = spark.createDataFrame([("a", 3.0), ("b", 3.0), (None, 3.0)], "level string, v double")
    found = rows.join(F.broadcast(unpacked(estimates)), "level", "left").select("level", distance([F.col("v")] * SIZE).alias("d"))
    assert {r["level"]: r["d"] for r in found.collect()} == {"a": 4.0 * SIZE, "b": None, None: None}
    mode = spark._jvm.org.apache.spark.sql.execution.ExplainMode.fromString("codegen")
    sizes = re.findall(r"maxMethodCodeSize:(\d+)", found._jdf.queryExecution().explainString(mode))
    assert sizes and max(map(int, sizes)) < 8000  # the JVM only interprets longer methods
