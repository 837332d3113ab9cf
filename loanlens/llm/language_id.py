"""Tell the language of a text by how short it can be written with what is known about each language.

Per language, a tree of byte contexts of up to ORDER bytes holds how often each
byte followed each context.  Prediction by partial matching turns these counts
into a probability for every next byte: the longest known context predicts it, or
else pays for an escape and hands over to the next shorter one.  The language
under which a text takes the fewest bits wins.  The counts are frozen after
fitting, so the price of a byte depends on nothing but the ORDER bytes before it,
and all prices are worked out once.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from loanlens.llm.text_columns import in_slices

#: Bytes of context at most.
ORDER = 4
UNDETERMINED = "und"
#: What stands before the first byte of each text.
START = b"\n" * ORDER
#: Prices looked up at once: bytes times languages.
PRICES_TOGETHER = 200_000


def byte_strings(data: np.ndarray, length: int) -> np.ndarray:
    """For each byte from number ORDER on, the ``length`` bytes that end with it, as one number."""
    stop, found = len(data), np.zeros(max(0, len(data) - ORDER), dtype=np.int64)
    for back in range(length - 1, -1, -1):
        found = found << 8 | data[ORDER - back:stop - back]
    return found


def places_in(known: np.ndarray, wanted: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where each number stands in the sorted ``known``, and whether it does."""
    at = np.minimum(np.searchsorted(known, wanted), len(known) - 1)
    return at, known[at] == wanted


@dataclass
class LanguageModel:
    """Prices in bits, one column per language.

    ``prices[k]`` belong to the byte strings ``strings[k]`` of k + 1 bytes: what the
    last byte costs after the others.  ``escapes[k]`` belong to the contexts
    ``contexts[k]`` of k bytes: what it costs that the next byte is unknown there.
    """

    languages: list[str]
    strings: list[np.ndarray]
    prices: list[np.ndarray]
    contexts: list[np.ndarray]
    escapes: list[np.ndarray]

    def byte_prices(self, data: np.ndarray) -> np.ndarray:
        """What each byte from number ORDER on costs in each language."""
        wanted = byte_strings(data, ORDER + 1)
        at, known = places_in(self.strings[ORDER], wanted)
        total = self.prices[ORDER][at]
        left = np.flatnonzero(~known)
        wanted, total[left] = wanted[left], 0
        for k in range(ORDER, -1, -1):
            at, known = places_in(self.contexts[k], wanted >> 8)
            total[left[known]] += self.escapes[k][at[known]]
            if k == 0:
                break
            wanted = wanted & (1 << 8 * k) - 1
            at, known = places_in(self.strings[k - 1], wanted)
            total[left[known]] += self.prices[k - 1][at[known]]
            left, wanted = left[~known], wanted[~known]
        total[left] += 8  # no context knows the byte: all 256 are alike
        return total

    def bits(self, texts: list[bytes]) -> np.ndarray:
        """How many bits each text takes in each language."""
        step, sums = PRICES_TOGETHER // max(1, len(self.languages)), np.zeros((len(texts), len(self.languages)))
        parts, owners, size = [], [], 0
        for owner, text in enumerate(texts):
            for at in range(0, len(text), step):
                parts.append((START if at == 0 else text[at - ORDER:at]) + text[at:at + step])
                owners.append(owner)
                size += len(parts[-1])
                if size >= step:
                    self.add_parts(sums, parts, owners)
                    parts, owners, size = [], [], 0
        self.add_parts(sums, parts, owners)
        return sums

    def add_parts(self, sums: np.ndarray, parts: list[bytes], owners: list[int]) -> None:
        if parts:
            prices = self.byte_prices(np.frombuffer(b"".join(parts), dtype=np.uint8)).astype(np.float64)
            starts = np.cumsum([0, *map(len, parts)])  # a part's first ORDER bytes are context, and so have no price of their own
            ranges = np.stack([starts[:-1], starts[1:] - ORDER], axis=1).ravel()
            np.add.at(sums, owners, np.add.reduceat(np.concatenate([prices, np.zeros((1, prices.shape[1]))]), ranges)[::2])


def fit_languages(texts: dict[str, list[bytes]]) -> LanguageModel:
    """Count what follows each context in the texts of each language, and price it."""
    languages = sorted(texts)
    data = [[np.frombuffer(START + t, dtype=np.uint8) for t in texts[name]] for name in languages]
    model = LanguageModel(languages, [], [], [], [])
    for k in range(ORDER + 1):
        none = np.zeros(0, np.int64)
        counted = [np.unique(np.concatenate([none, *(byte_strings(d, k + 1) for d in of)]), return_counts=True) for of in data]
        strings = np.unique(np.concatenate([none, *(found for found, _ in counted)]))
        contexts, context_of = np.unique(strings >> 8, return_inverse=True)
        prices = np.zeros((len(strings), len(languages)), dtype=np.float32)
        escapes = np.zeros((len(contexts), len(languages)), dtype=np.float32)
        for j, (found, counts) in enumerate(counted):
            at = np.searchsorted(strings, found)
            seen = np.bincount(context_of[at], counts, minlength=len(contexts))
            kinds = np.bincount(context_of[at], minlength=len(contexts))
            here = seen > 0
            escapes[here, j] = np.log2((seen[here] + kinds[here]) / kinds[here])
            shorter = model.prices[-1][np.searchsorted(model.strings[-1], strings & (1 << 8 * k) - 1), j] if k else 8.0
            prices[:, j] = escapes[context_of, j] + shorter
            prices[at, j] = np.log2((seen + kinds)[context_of[at]] / counts)
        for name, value in (("strings", strings), ("prices", prices), ("contexts", contexts), ("escapes", escapes)):
            getattr(model, name).append(value)
    return model


def language_sample(docs: DataFrame, key: str = "doc_id", text: str = "text", lang: str = "lang", per_language: int = 300,
                    longest: int = 20_000) -> dict[str, list[bytes]]:
    """Texts to learn from: for each language, up to ``per_language`` keys, the same ones on every run.

    Texts of more than ``longest`` characters, and those without a letter, a language
    or a key are not learned from.
    """
    body = F.col(f"`{text}`").cast("string")
    usable = docs.where(has_letter(body) & (F.length(body) <= longest) & F.col(f"`{lang}`").isNotNull()).select(
        F.col(f"`{key}`").alias("id"), F.col(f"`{lang}`").alias("language"), body.alias("body"))
    order = Window.partitionBy("language").orderBy(F.xxhash64("id"), "id")
    picked = usable.select("id", "language").withColumn("place", F.row_number().over(order)).where(F.col("place") <= per_language)
    rows = usable.join(F.broadcast(picked.select("id", "language").distinct()), ["id", "language"]).groupBy("language", "id").agg(
        F.min("body").alias("body")).collect()
    texts: dict[str, list[bytes]] = {}
    for r in sorted(rows):
        texts.setdefault(r["language"], []).append(r["body"].encode())
    return texts


def has_letter(text: Column) -> Column:
    return F.coalesce(text.rlike(r"\p{L}"), F.lit(False))


def with_language(docs: DataFrame, model: LanguageModel, text: str = "text", into: str = "lang_pred", score: str = "lang_score") -> DataFrame:
    """Add the likeliest language of each text, and its probability among the known ones, all equally likely beforehand.

    A text that is null or has no letter is ``und`` with score 0, and so is any text
    if no language was learned.  Of equally likely languages the first by name
    counts.  Only the text is looked at; existing columns with these names are replaced.
    """
    answer = pa.struct([("language", pa.string()), ("score", pa.float64())])

    @F.arrow_udf("struct<language: string, score: double>")
    def judge(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            for texts in in_slices((t.as_py() for t in batch), lambda t: len(t or b""), list, 1 << 20):
                rows = [{"language": UNDETERMINED, "score": 0.0}] * len(texts)
                judged = [i for i, t in enumerate(texts) if t is not None and model.languages]
                for i, bits in zip(judged, model.bits([texts[i] for i in judged])):
                    best = int(bits.argmin())
                    rows[i] = {"language": model.languages[best], "score": float(1 / np.exp2(np.maximum(bits[best] - bits, -1000)).sum())}
                yield pa.array(rows, answer)

    body = F.col(f"`{text}`").cast("string")
    found = judge(F.when(has_letter(body), body.cast("binary")))
    columns = {into: found["language"], score: found["score"]}
    kept = [F.col(f"`{c}`") for c in docs.columns if c not in columns]
    return docs.select(*kept, *(value.alias(name) for name, value in columns.items()))
