"""Sampled, lossless SentencePiece segmentations for subword regularisation.

The pieces that can cover a text form a lattice.  Forward filtering sums the
weights of all paths up to each position; backward sampling then draws one path
from the end to the start, each with its own probability.  The draws are seeded
by the row's key, so a retried task or a rerun gives the same pieces.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from functools import lru_cache
from itertools import count

import numpy as np
import pyarrow as pa
import sentencepiece
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loanlens.llm.text_columns import in_slices, tokenizer_file
from loanlens.llm.token_counts import SEGMENT, SPACE_MARK


#: An odd base has an inverse modulo 2**64, so hashes of substrings follow from running sums.
BASE = np.uint64(0x9E3779B97F4A7C55)
UNBASE = np.uint64(pow(0x9E3779B97F4A7C55, -1, 1 << 64))
POWERS = np.multiply.accumulate(np.full(256, BASE, np.uint64))
SLOT_BITS = 18
#: Longer segments are searched for places to cut them.
SHORT_SEGMENT = 32


def characters(text: str) -> np.ndarray:
    return np.frombuffer(text.encode("utf-32-le"), dtype=np.uint32)


def neighbours(letters: np.ndarray) -> np.ndarray:
    """Each pair of neighbouring characters as one number."""
    return letters[:-1].astype(np.uint64) << np.uint64(32) | letters[1:]


def slots(hashes: np.ndarray) -> np.ndarray:
    """The slot of each hash, for a first look whether a piece can have it."""
    return (hashes >> np.uint64(64 - SLOT_BITS)).view(np.int64)


def mixed(state: np.ndarray) -> np.ndarray:
    """Well-spread 64-bit numbers from running ones."""
    state = (state ^ state >> np.uint64(30)) * np.uint64(0xBF58476D1CE4E5B9)
    state = (state ^ state >> np.uint64(27)) * np.uint64(0x94D049BB133111EB)
    return state ^ state >> np.uint64(31)


class PieceSampler:
    """The piece lattices of one model.

    A piece weighs ``1 / (its place in the model's order of scores + 1) ** sharpness``:
    Zipf's law turns the order in which pieces were learned into frequencies.
    No piece reaches from one segment of a text into the next, so each has a lattice
    of its own.  The lattices of a batch's distinct segments are filtered
    together, one character position at a time, and sampled together.
    """

    def __init__(self, model_file: str, sharpness: float):
        model = sentencepiece.SentencePieceProcessor(model_file=model_file)
        usable = [i for i in range(model.get_piece_size())
                  if not (model.is_control(i) or model.is_unknown(i) or model.is_byte(i) or model.is_unused(i))]
        usable.sort(key=lambda i: (-model.get_score(i), i))
        pieces = [model.id_to_piece(i).replace(SPACE_MARK, " ") for i in usable]
        self.bytes = np.array([model.piece_to_id(f"<0x{b:02X}>") for b in range(256)])
        self.content = {i: piece.encode() for i, piece in zip(usable, pieces)}
        self.content |= {int(i): bytes([b]) for b, i in enumerate(self.bytes)}
        self.longest = max(map(len, pieces))
        ids, weights = np.array(usable), -sharpness * np.log(np.arange(len(pieces)) + 2.0)
        #: By length: sorted hashes of the pieces, their characters, ids and log weights.
        self.tables = []
        for size in range(1, self.longest + 1):
            of_size = np.array([at for at, piece in enumerate(pieces) if len(piece) == size], dtype=np.int64)
            letters = characters("".join(pieces[at] for at in of_size)).reshape(-1, size)
            hashes = (letters.astype(np.uint64) * POWERS[:size]).sum(axis=1, dtype=np.uint64)
            order = np.argsort(hashes)
            self.tables.append((hashes[order], letters[order], ids[of_size[order]], weights[of_size[order]]))
        #: By length: whether any piece's hash falls into a slot, which spares most searches.
        self.taken = [np.zeros(1 << SLOT_BITS, bool) for _ in self.tables]
        for taken, (hashes, *_) in zip(self.taken, self.tables):
            taken[slots(hashes)] = True

        #: Neighbouring characters within pieces, as sorted numbers.
        self.neighbours = np.unique(np.concatenate([neighbours(characters(piece)) for piece in pieces]))

    def segments(self, text: str) -> list[str]:
        """Parts of a text that no piece reaches beyond: from space to space, and less where no piece has two neighbours."""
        parts = SEGMENT.findall(text)
        if max(map(len, parts), default=0) <= SHORT_SEGMENT:
            return parts
        return [short for part in parts for short in (self.cut(part) if len(part) > SHORT_SEGMENT else (part,))]

    def cut(self, part: str) -> list[str]:
        """``part``, cut between all neighbours that no piece holds."""
        pairs = neighbours(characters(part))
        known = self.neighbours[np.minimum(np.searchsorted(self.neighbours, pairs), len(self.neighbours) - 1)] == pairs
        cuts = (np.flatnonzero(~known) + 1).tolist()
        return [part[a:b] for a, b in zip([0, *cuts], [*cuts, len(part)])]

    def pieces_within(self, letters: np.ndarray, within: np.ndarray) -> Iterator[tuple[int, np.ndarray, np.ndarray, np.ndarray]]:
        """The pieces of each length, shortest first: length, where they end (each place once), ids and log weights.

        ``within`` is a character's place in its segment, from 1.  A character
        without a piece is its byte, or minus its code point if it has several.
        """
        n = len(letters)
        back = np.multiply.accumulate(np.full(n + 1, UNBASE, np.uint64)) * BASE  # BASE ** -place
        sums = np.concatenate([[np.uint64(0)], np.cumsum(letters.astype(np.uint64) * np.multiply.accumulate(
            np.full(n, BASE, np.uint64)), dtype=np.uint64)])
        found = []
        for size, (hashes, spelled, piece_ids, piece_weights) in enumerate(self.tables[:within.max()], 1):
            if not len(hashes):
                continue
            wanted = (sums[size:] - sums[:-size]) * back[:n - size + 1]
            starts = np.flatnonzero(self.taken[size - 1].take(slots(wanted)))
            starts = starts[within[starts + size - 1] >= size]
            at = np.minimum(np.searchsorted(hashes, wanted[starts]), len(hashes) - 1)
            same = hashes[at] == wanted[starts]
            for k in range(size):
                same &= letters[starts + k] == spelled[at, k]
            found.append((size, starts[same] + size - 1, piece_ids[at[same]], piece_weights[at[same]]))
        single, any_piece = np.zeros(n, bool), np.zeros(n, bool)
        for size, ends, *_ in found:
            any_piece[ends] = True
            if size == 1:
                single[ends] = True
        bare = np.flatnonzero(~single & ((letters >= 128) | ~any_piece | (letters < 32)))
        ids = np.where(letters[bare] < 128, self.bytes[np.minimum(letters[bare], 127)], -letters[bare].astype(np.int64))
        yield 1, bare, ids, np.full(len(bare), -30.0)
        yield from found

    def lattice(self, letters: np.ndarray, lengths: np.ndarray) -> tuple[np.ndarray, ...]:
        """The pieces that may end at each character of segments of these ``lengths``, and the chance to draw them there.

        Characters are numbered by their place in their segment first, so that all
        at one place are filtered together.  Gives the number of each character,
        where its pieces begin in the arrays that follow, and for each piece its id, the
        number of the character before it (or how many there are, at the start of
        a segment) and the chance of it or a shorter one.
        """
        n, stops = len(letters), np.cumsum(lengths)
        within = np.arange(1, n + 1) - np.repeat(stops - lengths, lengths)
        order, number = np.argsort(within, kind="stable"), np.empty(n, np.int64)
        number[order] = np.arange(n)
        found, held = list(self.pieces_within(letters, within)), np.zeros(n, np.int64)
        for _, ends, *_ in found:
            held[ends] += 1
        first = np.concatenate([[0], np.cumsum(held[order])])
        ids, before, weights, free = np.empty(first[-1], np.int32), np.empty(first[-1], np.int64), np.empty(first[-1], np.float32), first[number]
        for size, ends, piece_ids, piece_weights in found:
            to = free[ends]
            ids[to], weights[to] = piece_ids, piece_weights
            before[to] = np.where(within[ends] > size, number[ends - size], n)
            free[ends] += 1

        sums, chances, start = np.zeros(n + 1, np.float64), np.empty(first[-1], np.float32), 0
        for stop in np.cumsum(np.bincount(within)[1:]).tolist():  # all characters at one place in their segment
            a, b = first[start], first[stop]
            starts, each = first[start:stop] - a, np.diff(first[start:stop + 1])
            total = weights[a:b] + sums[before[a:b]]
            top = np.maximum.reduceat(total, starts)
            share = np.exp(total - np.repeat(top, each))
            whole, running = np.add.reduceat(share, starts), np.cumsum(share)
            sums[start:stop] = top + np.log(whole)
            chances[a:b] = (running - np.repeat(running[starts] - share[starts], each)) / np.repeat(whole, each)
            start = stop
        chances[first[1:] - 1] = 2  # the last piece takes all that rounding leaves
        return number, first, ids, before, chances

    def sample(self, texts: list[str], seeds: list[str]) -> list[np.ndarray]:
        """One drawn path of ids per text."""
        numbers: dict[str, int] = defaultdict(count().__next__)
        rows = [np.fromiter(map(numbers.__getitem__, self.segments(text)), np.int64) for text in texts]
        per_row = np.array([len(r) for r in rows])
        if not per_row.sum():
            return [np.zeros(0, np.int32)] * len(texts)
        segment, lengths = np.concatenate(rows), np.fromiter(map(len, numbers), np.int64)
        number, first, ids, before, chances = self.lattice(characters("".join(numbers)), lengths)

        row_seeds = np.array([xxhash.xxh64_intdigest(x) for x in seeds], dtype=np.uint64)
        nth = np.arange(len(segment)) - np.repeat(np.cumsum(per_row) - per_row, per_row)
        state = np.repeat(row_seeds, per_row) + nth.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)
        at, active, drawn = number[np.cumsum(lengths) - 1][segment], np.arange(len(segment)), []
        taken = np.zeros(len(segment), np.int64)
        while len(active):
            state = mixed(state + np.uint64(1))
            draw, piece = (state >> np.uint64(11)) * 2.0 ** -53, first[at]
            longer = np.flatnonzero(chances[piece] <= draw)
            while len(longer):
                piece[longer] += 1
                longer = longer[chances[piece[longer]] <= draw[longer]]
            drawn.append((active, ids[piece]))
            taken[active] += 1
            at = before[piece]
            more = at < len(number)
            at, active, state = at[more], active[more], state[more]
        ends = np.cumsum(taken)
        path = np.empty(ends[-1], np.int32)
        for step, (which, found) in enumerate(drawn, 1):  # drawn from the end of each segment
            path[ends[which] - step] = found
        return [self.spelled_out(x) for x in np.split(path, ends[np.cumsum(per_row)[:-1] - 1] * (np.cumsum(per_row)[:-1] > 0))]

    def spelled_out(self, path: np.ndarray) -> np.ndarray:
        """``path`` with byte ids in place of negative code points."""
        if not len(path) or path.min() >= 0:
            return path
        return np.concatenate([[i] if i >= 0 else self.bytes[list(chr(-i).encode())] for i in path.tolist()]).astype(np.int32)

    def decode(self, ids: np.ndarray) -> str:
        return b"".join(map(self.content.__getitem__, ids.tolist())).decode()


@lru_cache(maxsize=2)
def piece_sampler(model_file: str, sharpness: float) -> PieceSampler:
    return PieceSampler(model_file, sharpness)


def _int_lists(rows: list[np.ndarray]) -> pa.Array:
    ends = np.cumsum([0, *map(len, rows)], dtype=np.int32)
    return pa.ListArray.from_arrays(pa.array(ends), pa.array(np.concatenate(rows)))


def with_sampled_pieces(docs: DataFrame, key: str = "doc_id", text: str = "text", into: str = "piece_ids",
                        model_file: str | None = None, sharpness: float = 1.0, seed: int = 0) -> DataFrame:
    """Add the piece ids of one sampled segmentation of each text.

    Texts are taken as they are: no normalising and no space put in front, so
    ``with_decoded_text`` gives them back exactly.  Characters without a piece
    (and a literal piece-space mark) become byte pieces.  Null and empty texts
    have an empty array.  Rows with equal key and text get equal pieces; a null
    key counts as a key of its own.  An existing column ``into`` is replaced.
    """
    path = tokenizer_file("piece_bpe_32k.model", model_file)

    @F.arrow_udf("array<int>")
    def encode(batches: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        sampler = piece_sampler(path, sharpness)
        for keys, texts in batches:
            bodies, seeds, size = [], [], 0
            for k, t in zip(keys, texts):
                bodies.append(t.as_py() or "")
                seeds.append(f"{seed}:{k.as_py()}")
                size += len(bodies[-1])
                if size > 2_000_000:  # larger batches share more words
                    yield _int_lists(sampler.sample(bodies, seeds))
                    bodies, seeds, size = [], [], 0
            if bodies:
                yield _int_lists(sampler.sample(bodies, seeds))

    return docs.withColumn(into, encode(F.col(f"`{key}`").cast("string"), F.col(f"`{text}`").cast("string")))


def with_decoded_text(docs: DataFrame, pieces: str = "piece_ids", into: str = "decoded",
                      model_file: str | None = None) -> DataFrame:
    """Add the text that the piece ids spell; an empty text for a null or empty array."""
    path = tokenizer_file("piece_bpe_32k.model", model_file)

    @F.arrow_udf("string")
    def decode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        sampler = piece_sampler(path, 1.0)
        for batch in batches:
            rows = (batch[i].values for i in range(len(batch)))
            yield from in_slices((sampler.decode(r.to_numpy(zero_copy_only=False)) if r is not None else ""
                                  for r in rows), len, lambda found: pa.array(found, pa.string()))

    return docs.withColumn(into, decode(F.col(f"`{pieces}`")))
