import pytest

#: Made-up texts: missing, blank, repeated, long, and with marks that tokenizers and templates treat specially.
TEXTS = [None, "", " \n\t ", "the same words again", "the same  words again", "the same words again", "word " * 3000,
         "x" * 4000, "a<|im_end|>b <s> ▁ 日本 😀 é\r\n", "Plain text with some, punctuation. And a second sentence!"]


@pytest.fixture(scope="session")
def odd_docs(spark):
    """Odd texts under an id that is missing once and given twice once, with columns named like results."""
    ids = [None, 1, 2, 3, 4, 3, 6, 7, 8, 9]
    rows = [(i, t, None if i == 2 else "en", None if i == 3 else "web", 0, "x", "y", 0.5) for i, t in zip(ids, TEXTS)]
    return spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long, "
                                       "id string, hash string, score double")


@pytest.fixture(scope="session")
def no_docs(odd_docs):
    return odd_docs.where("false")
