import hashlib
import random
import re

import pytest
from pyspark.sql import functions as F

from loanlens.llm.components import connected_components
from loanlens.llm.exact_dedup import content_hash, exact_duplicates, without_exact_duplicates
from loanlens.llm.simhash_dedup import fingerprint, near_duplicates, near_links, without_near_duplicates


@pytest.mark.parametrize("hashed", [content_hash, lambda text: F.substring(F.md5(text), 1, 1)], ids=["full", "colliding"])
def test_exact_duplicates_compare_texts(spark, odd_docs, no_docs, hashed):
    assert exact_duplicates(no_docs).count() == 0
    rows = [(r["doc_id"], r["text"] or "") for r in odd_docs.collect()]
    normal = lambda text: re.sub("[\x20\x09-\x0D]", "", text)
    expected = []
    for key, text in rows:
        group = [(k, t) for k, t in rows if normal(t) == normal(text)]
        keep = min(group, key=lambda x: (-len(x[1]), x[0] is None, x[0] or 0))[0]
        expected.append((key, keep, len(group), key == keep, hashlib.sha256(normal(text).encode()).hexdigest()))
    assert sorted(map(str, expected)) == sorted(str(tuple(r)) for r in exact_duplicates(odd_docs, hashed=hashed).collect())


def test_near_duplicates_equal_comparing_all(spark, odd_docs, no_docs):
    assert near_duplicates(no_docs).count() == 0
    draw = random.Random(2)
    base = [" ".join(draw.choice(["on", "the", "hill", "we", "saw", "red"]) for _ in range(300)) for _ in range(12)]
    texts = [t for t in base for _ in range(4)]  # made up: copies with a word or two changed
    texts = [" ".join(w if draw.random() > 0.004 else "blue" for w in t.split()) for t in texts] + ["", " ", "One two"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    prints = [fingerprint(t.encode()) for t in texts]
    root = list(range(len(texts)))
    for _ in root:
        for i, a in enumerate(prints):
            root[i] = min(root[j] for j, b in enumerate(prints) if (a ^ b).bit_count() <= 2)
    found = near_duplicates(docs).collect()
    assert {r["doc_id"]: (r["fingerprint"] % (1 << 64), r["component_id"]) for r in found} == \
        {i: (prints[i], root[i]) for i in range(len(texts))}
    assert {r["doc_id"] for r in without_near_duplicates(docs).collect()} == set(root)
    assert near_duplicates(odd_docs).count() == odd_docs.count()


def test_anchors_miss_no_close_pair(spark):
    draw = random.Random(4)
    words = {draw.getrandbits(64) for _ in range(60)}
    words |= {w ^ (1 << draw.randrange(64)) ^ (1 << draw.randrange(64)) for w in words for _ in range(5)}
    signed = {w - (1 << 64) if w >> 63 else w for w in words}
    links = near_links(spark.createDataFrame([(w,) for w in signed], "fingerprint long"), 2).collect()
    expected = {(a, b) for a in signed for b in signed if a < b and ((a ^ b) % (1 << 64)).bit_count() <= 2}
    assert len(links) == len(expected) and {(r["a"], r["b"]) for r in links} == expected


def test_components_of_chains_stars_and_rings(spark):
    links = [(i, i + 1) for i in range(40)] + [(100, i) for i in range(101, 130)] + [(200, 201), (201, 202), (202, 200), (300, 300)]
    found = {r["node"]: r["root"] for r in connected_components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert found == {i: 0 for i in range(41)} | {i: 100 for i in range(100, 130)} | {200: 200, 201: 200, 202: 200}


@pytest.mark.parametrize("without", [without_exact_duplicates, without_near_duplicates])
def test_rows_without_a_key_of_their_own(spark, without):
    texts = ["one two three four", "five six seven eight", "nine ten eleven twelve"]  # made up
    rows = [(None, texts[0]), (None, texts[0]), (5, texts[1]), (5, texts[1]), (5, texts[2]), (None, texts[2]), (None, None), (None, "")]
    docs = spark.createDataFrame([(*r, "x") for r in rows], "doc_id long, text string, row string").repartition(3)
    kept = [(r["doc_id"], r["text"] or "") for r in without(docs).collect()]
    assert sorted(kept, key=str) == sorted([(None, texts[0]), (5, texts[1]), (5, texts[2]), (None, "")], key=str)
    assert without(docs).columns == docs.columns


def test_only_duplicates_go(spark):
    docs = spark.createDataFrame([(1, "a b", 3), (2, "ab", 2), (3, "c", 1)], "doc_id long, text string, n_chars long")
    assert without_exact_duplicates(docs).orderBy("doc_id").collect() == docs.where("doc_id != 2").collect()
