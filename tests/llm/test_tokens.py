import os
import random
import zlib
from collections import Counter

import numpy as np
import pytest
import sentencepiece
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from loanlens.llm import packing, piece_sampling, token_counts

PIECES = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
WORDS = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
BITS = ["a", "the", "ing", " ", "  ", "\n", "\t", "é", "▁", "日", "😀", "!!", "<s>", "</s>", "12", "\x00", "́", "ﬁ", "İ",
        "<|endoftext|>", "<|ENDOFTEXT|>", "'s", "Σ", "\xa0", "\x85", "\x1c"]


def made_up(n: int) -> list[str]:
    draw = random.Random(3)
    return ["".join(draw.choice(BITS) for _ in range(draw.randint(0, 25))) for _ in range(n)]


def test_prefix_counts_equal_encoding_each_prefix():
    model, counter = sentencepiece.SentencePieceProcessor(model_file=PIECES), token_counts.PrefixCounter(PIECES)
    for text in [*made_up(400), " " * 70, "a" + " " * 40 + "b", "thntatly eringou onble"]:
        assert counter.prefix_counts(text).tolist() == [len(model.encode(text[:k])) for k in range(1, len(text) + 1)]


def test_prefix_questions(spark, odd_docs, no_docs):
    found = token_counts.with_prefix_counts(odd_docs)
    assert found.columns == [*odd_docs.columns, "prefix_tokens"] and token_counts.with_prefix_counts(no_docs).count() == 0
    model, counts = sentencepiece.SentencePieceProcessor(model_file=PIECES), F.col("prefix_tokens")
    rows = found.select("text", token_counts.token_total(counts).alias("all"), token_counts.tokens_of_first(counts, 7).alias("seven"),
                        token_counts.longest_prefix_within(counts, 5).alias("cut")).collect()
    for r in rows:
        text = r["text"] or ""
        assert (r["all"], r["seven"]) == (len(model.encode(text)), len(model.encode(text[:7])))
        assert r["cut"] == max(k for k in range(min(len(text), 200) + 1) if len(model.encode(text[:k])) <= 5) or len(text) > 200


def test_sampled_pieces_decode_to_the_text_and_repeat(spark, odd_docs, no_docs):
    found = piece_sampling.with_decoded_text(piece_sampling.with_sampled_pieces(odd_docs)).collect()
    assert all(r["decoded"] == (r["text"] or "") for r in found)
    again = piece_sampling.with_sampled_pieces(odd_docs.repartition(5)).collect()
    assert sorted(map(str, ((r["doc_id"], r["text"], r["piece_ids"]) for r in again))) == \
        sorted(map(str, ((r["doc_id"], r["text"], r["piece_ids"]) for r in found)))
    assert piece_sampling.with_sampled_pieces(no_docs).count() == 0


def test_samples_follow_the_path_weights():
    sampler = piece_sampling.PieceSampler(PIECES, 1.0)
    pieces = {"".join(map(chr, letters)): (int(i), float(w)) for _, table, ids, weights in sampler.tables
              for letters, i, w in zip(table, ids, weights)}

    def paths(text):
        if not text:
            yield (), 0.0
        for k in range(1, len(text) + 1):
            if text[:k] in pieces:
                for rest, weight in paths(text[k:]):
                    yield (pieces[text[:k]][0], *rest), weight + pieces[text[:k]][1]

    weights = {path: np.exp(w) for path, w in paths("there")}
    drawn = Counter(tuple(p.tolist()) for p in sampler.sample(["there"] * 20_000, [str(i) for i in range(20_000)]))
    assert all(abs(drawn[p] / 20_000 - w / sum(weights.values())) < 0.01 for p, w in weights.items())
    assert all(sampler.decode(p) == t for t, p in zip(made_up(500), sampler.sample(made_up(500), ["0"] * 500)))


def test_texts_without_spaces_are_cut_where_no_piece_crosses():
    draw, sampler = random.Random(6), piece_sampling.PieceSampler(PIECES, 1.0)
    text = "".join(draw.choice("日本語中文字的是不了人我在有他这為之大來以個们到说") if draw.random() < 0.9 else "word" for _ in range(4000))
    parts = list(sampler.segments(text))
    assert "".join(parts) == text and len(parts) > 1000
    ends = set(np.cumsum([len(p) for p in parts]).tolist())
    pieces = {piece.decode() for i, piece in sampler.content.items() if i not in set(sampler.bytes.tolist())}
    crossing = [text[a:b] for a in range(len(text)) for b in range(a + 2, min(a + 17, len(text) + 1))
                if text[a:b] in pieces and any(c in ends for c in range(a + 1, b))]
    assert not crossing and sampler.decode(sampler.sample([text], ["1"])[0]) == text


def test_lattice_holds_only_the_pieces_of_the_text():
    sampler = piece_sampling.PieceSampler(PIECES, 1.0)
    text = " there"
    number, first, ids, before, chances = sampler.lattice(piece_sampling.characters(text), np.array([len(text)]))
    spelled = {content: i for i, content in reversed(sampler.content.items())}  # pieces come before bytes
    for end in range(len(text)):
        pieces = range(first[number[end]], first[number[end] + 1])
        assert [ids[p] for p in pieces] == [spelled[text[a:end + 1].encode()] for a in range(end, -1, -1) if text[a:end + 1].encode() in spelled]
        assert (np.diff(chances[pieces.start:pieces.stop]) > 0).all() and len(before) == len(ids) == first[-1]



def test_word_encoder_equals_the_tokenizer():
    library, encoder = Tokenizer.from_file(WORDS), packing.WordEncoder(WORDS)
    for text in [*made_up(800), "Über straße, don't ÉTÉ 12,5 œuvre"]:
        assert np.frombuffer(encoder.encode(text.encode()), "<u4").tolist() == library.encode(text, add_special_tokens=False).ids


def test_packing_places_every_token_once(spark, odd_docs, no_docs):
    assert packing.packed_documents(no_docs).count() == 0
    rows = packing.packed_documents(odd_docs, capacity=64).collect()
    library, whole = Tokenizer.from_file(WORDS), Counter()
    for r in odd_docs.collect():
        ids = library.encode(r["text"] or "", add_special_tokens=False).ids + [1]
        for at in range(0, len(ids), 64):
            part = np.array(ids[at:at + 64], "<u4")
            whole[r["doc_id"], at, len(part), zlib.crc32(part.tobytes()), len(ids)] += 1
    assert whole == Counter((r["doc_id"], r["start"], r["length"], r["ids_crc32"], r["doc_tokens"]) for r in rows)
    sequences = {}
    for r in sorted(rows, key=lambda r: (r["sequence_id"], r["offset"])):
        assert r["offset"] == sequences.get(r["sequence_id"], 0)
        sequences[r["sequence_id"]] = r["offset"] + r["length"]
    assert max(sequences.values()) <= 64 and sorted(sequences) == list(range(len(sequences)))


@pytest.mark.parametrize("seed", range(30))
def test_fullest_window_is_the_best_of_all(seed):
    draw = random.Random(seed)
    items = sorted(draw.randint(1, 29) for _ in range(9))
    best = max(total for mask in range(1 << 8) if (total := items[-1] + sum(x for i, x in enumerate(items[:-1]) if mask >> i & 1)) <= 30)
    chosen = packing.fullest_window(Counter(items), 30)
    assert sum(n * c for n, c in chosen.items()) == best and not Counter(chosen) - Counter(items)
