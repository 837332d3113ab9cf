import hashlib
import os
from collections import Counter, defaultdict

import pytest
import sentencepiece
from tokenizers import Tokenizer

from loanlens.llm import hot_keys, token_alignment
from tests.llm.test_tokens import made_up

FIRST = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
SECOND = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


@pytest.fixture(scope="module")
def by_hand():
    """Groups, linked pairs (once per occurrence) and token counts of a text, from the libraries' ids of the whole text."""
    first, second = Tokenizer.from_file(FIRST), sentencepiece.SentencePieceProcessor(model_file=SECOND)
    first.encode_special_tokens = True
    shown = [*range(33, 127), *range(161, 173), *range(174, 256)]
    letters = {chr(b): b for b in shown} | {chr(256 + i): b for i, b in enumerate(b for b in range(256) if b not in shown)}

    def places(spelled: list[bytes]) -> list[tuple[int, int]]:
        ends = [sum(map(len, spelled[:i + 1])) for i in range(len(spelled))]
        return [*zip([0, *ends], ends)]

    def aligned(text):
        a, b = first.encode(" " + (text or ""), add_special_tokens=False).ids, second.encode(text or "")
        a_spelled = [bytes(letters[c] for c in first.id_to_token(i)) for i in a]
        b_spelled = [bytes([int(p[3:5], 16)]) if second.is_byte(i) else p.replace("▁", " ").encode() for i, p in zip(b, map(second.id_to_piece, b))]
        if not text or {b"".join(a_spelled), b"".join(b_spelled)} != {(" " + text).encode()}:
            return "", [], 0, 0
        a_places, b_places = places(a_spelled), places(b_spelled)
        cuts = [0, *sorted({e for _, e in a_places} & {e for _, e in b_places})]
        inside = lambda ids, at, start, stop: ",".join(str(i) for i, (s, e) in zip(ids, at) if start <= s and e <= stop)
        groups = ";".join(f"{inside(a, a_places, s, e)}|{inside(b, b_places, s, e)}" for s, e in zip(cuts, cuts[1:]))
        links = [(i, j) for i, (s, e) in zip(a, a_places) for j, (t, f) in zip(b, b_places) if s < f and t < e]
        return groups, links, len(a), len(b)

    return aligned


def test_texts_equal_aligning_whole_texts(by_hand):
    aligner = token_alignment.TokenAligner(FIRST, SECOND)
    for text in [*made_up(800), "It's 'so', isn't\n\n it?\nWe'll see.\n", "tiea.\nInon,and (3.5%) ", "日本語のテキスト ж́aй"]:
        groups, links, n_first, n_second = by_hand(text)
        found = aligner.text(text) or ("", b"", 0, 0, 0)
        pairs = Counter(divmod(int.from_bytes(found[1][at:at + 8], "little"), token_alignment.PAIR_BASE) for at in range(0, len(found[1]), 8))
        assert (found[0], pairs, found[2:]) == (groups, Counter(links), (n_first, n_second, groups.count(";") + bool(groups)))


def test_corpus_statistics(spark, odd_docs, no_docs, by_hand):
    assert token_alignment.alignment_statistics(no_docs).count() == 0
    docs, uses, most = [(r["doc_id"], *by_hand(r["text"])) for r in odd_docs.collect()], Counter(), defaultdict(int)
    for _, _, links, _, _ in docs:
        uses.update(set(links))
    for (a, _), n in uses.items():
        most[a] = max(most[a], n)
    wanted = [(i, n_a, n_b, groups.count(";") + bool(groups), len(links), sum(uses[x] == most[x[0]] for x in links), sum(uses[x] for x in links),
               hashlib.sha256(groups.encode()).hexdigest() if groups else "") for i, groups, links, n_a, n_b in docs]
    assert sorted(map(tuple, token_alignment.alignment_statistics(odd_docs).collect()), key=repr) == sorted(wanted, key=repr)


def test_rare_and_hot_keys_are_looked_up_alike(spark, monkeypatch):
    monkeypatch.setattr(hot_keys, "HOT_SHARE", 3)
    rows = spark.createDataFrame([(k,) for k in [1] * 6 + [2, 3]], "k long")
    table = spark.createDataFrame([(1, 6, "a"), (2, 1, "b"), (4, 0, "d")], "k long, uses long, name string")
    found = hot_keys.joined_with_table(rows, table, ["k"])
    assert Counter(map(tuple, found.collect())) == {(1, "a"): 6, (2, "b"): 1, (3, None): 1}
