import math
import os
import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from loanlens.llm import language_id, queries

#: Made-up texts in two made-up languages.
TEXTS = {"aa": [b"abab aba bab", b"ab ab abba"], "bb": ["éaé xyz aéx".encode(), b"zyx zyx", b"\n"]}


def bits_by_hand(text: bytes, learned: list[bytes]) -> float:
    """Price each byte by looking through the learned texts for its contexts, longest first."""
    order, total = language_id.ORDER, 0.0
    padded = language_id.START + text
    for at in range(order, len(padded)):
        for k in range(order, -1, -1):
            context = padded[at - k:at]
            followers = Counter(t[i] for t in (language_id.START + x for x in learned)
                                for i in range(order, len(t)) if t[i - k:i] == context)
            n, kinds = sum(followers.values()), len(followers)
            if followers[padded[at]]:
                total += math.log2((n + kinds) / followers[padded[at]])
                break
            total += math.log2((n + kinds) / kinds) if kinds else 0
        else:
            total += 8
    return total


def test_prices_equal_counting_by_hand(monkeypatch):
    monkeypatch.setattr(language_id, "PRICES_TOGETHER", 20)  # texts are cut into parts of ten bytes
    model, draw = language_id.fit_languages(TEXTS), random.Random(1)
    texts = [b"", b"a", "abab é xyz unknown".encode(), *(bytes(draw.choices(b"abxyz \n\xc3\xa9q", k=draw.randint(1, 35))) for _ in range(40))]
    wanted = [[bits_by_hand(t, TEXTS[name]) for name in ("aa", "bb")] for t in texts]
    assert np.allclose(model.bits(texts), wanted, rtol=1e-5)


def test_odd_texts(spark, odd_docs, no_docs):
    model = language_id.fit_languages({"en": [b"the same words again with punctuation"], "xx": [b"qqqq zzzz"]})
    found = language_id.with_language(odd_docs, model, into="lang", score="score")
    assert sorted(found.columns) == sorted(odd_docs.columns) and language_id.with_language(no_docs, model).count() == 0
    for r in found.collect():
        letters = any(c.isalpha() for c in r["text"] or "")
        assert (r["lang"] != "und") == letters and (0 < r["score"] <= 1 if letters else r["score"] == 0)
    nothing = language_id.fit_languages(language_id.language_sample(no_docs))
    assert {r["lang_pred"] for r in language_id.with_language(odd_docs, nothing).collect()} == {"und"}


@pytest.mark.parametrize("folder", ["sf0.01"])
def test_held_out_documents_are_told_apart(spark, folder):
    data_dir = os.path.join(os.environ["TEST_DATA_DIR"], folder)
    known = queries.table(spark, data_dir, "documents").select("doc_id", "lang")
    rows = queries.document_languages(spark, data_dir).where("held_out").join(known, "doc_id").where(F.col("lang_pred") != "und")
    assert rows.where("lang_pred = lang").count() >= 0.99 * rows.count() > 0
