"""Exact nearest neighbours of many points, without comparing all points with each other.

The rows are divided into cells by a tree of median cuts, and each cell knows the
bounds of its rows.  A query first looks into the nearest cells that hold enough rows,
which gives it a distance that its neighbours cannot exceed; then it looks into every
cell whose bounds come that near, so no neighbour is missed.  Rows and queries of a
crowded cell meet in blocks of bounded size.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from loanlens.functions.hashing import unit_hash
from loanlens.operators.ordered import stored

#: Rows in a cell, about, as long as there are no more than MAX_CELLS.
CELL_ROWS = 2_000
MAX_CELLS = 4_096
#: Rows that the cuts are chosen from, about.  They decide how fast a search is, never what it finds.
SAMPLE_ROWS = 50_000
#: Rows, and queries, that meet in one group, about.
BLOCK_ROWS = 5_000


def points(vectors: pa.Array) -> np.ndarray:
    return vectors.flatten().to_numpy(zero_copy_only=False).reshape(len(vectors), -1)


class MedianCuts:
    """A full binary tree whose leaves are numbered cells."""

    def __init__(self, sample: np.ndarray, depth: int):
        self.depth = depth
        self.columns, self.cuts = np.zeros((1 << depth) - 1, np.int64), np.zeros((1 << depth) - 1)
        waiting = [(0, sample)]
        while waiting:
            node, rows = waiting.pop()
            if node >= len(self.cuts) or not len(rows):
                continue
            column = int(rows.std(axis=0).argmax())
            values = np.sort(rows[:, column])
            cut = values[(len(values) - 1) // 2]
            if cut == values[-1] > values[0]:  # nothing lies above, so the most frequent value goes there
                cut = values[values < cut][-1]
            self.columns[node], self.cuts[node] = column, cut
            above = rows[:, column] > cut
            waiting += [(2 * node + 1, rows[~above]), (2 * node + 2, rows[above])]

    def cell(self, rows: np.ndarray) -> np.ndarray:
        node, each = np.zeros(len(rows), np.int64), np.arange(len(rows))
        for _ in range(self.depth):
            node = 2 * node + 1 + (rows[each, self.columns[node]] > self.cuts[node])
        return node - len(self.cuts)


def in_cells(rows: DataFrame, cell_rows: int = CELL_ROWS) -> DataFrame:
    """Add to (id, vec) the cell of each row."""
    n = rows.count()
    sample = rows.where(unit_hash(0, "neighbour-sample", "id") < SAMPLE_ROWS / max(n, 1)).select("vec").toArrow()["vec"]
    depth = max(0, min(n // cell_rows, len(sample) // 8, MAX_CELLS - 1)).bit_length()
    tree = MedianCuts(points(sample.combine_chunks()) if len(sample) else np.zeros((0, 1)), depth)

    @F.arrow_udf("long")
    def cell(vectors: pa.Array) -> pa.Array:
        return pa.array(tree.cell(points(vectors)), pa.int64())

    return stored(rows.withColumn("cell", cell("vec")), "neighbour-cells")


def cells_to_visit(cells: DataFrame, width: int, k: int) -> Column:
    """The cells that a query (vec, reach) has to look into; without a reach, the nearest ones that hold k rows."""
    bounds = cells.groupBy("cell").agg(F.count("*").alias("n"), *(
        f(F.get("vec", F.lit(i))).alias(f"{name}{i}") for i in range(width) for name, f in (("low", F.min), ("high", F.max)))).collect()
    numbers, held = np.array([b["cell"] for b in bounds]), np.array([b["n"] for b in bounds])  # MAX_CELLS at most
    lows, highs = (np.array([[b[f"{name}{i}"] for i in range(width)] for b in bounds]) for name in ("low", "high"))

    @F.arrow_udf("array<long>")
    def visits(batches: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        for vectors, reaches in batches:
            found = []
            for x, reach in zip(points(vectors), reaches.to_numpy(zero_copy_only=False)):
                away = np.sqrt((np.maximum(np.maximum(lows - x, x - highs), 0) ** 2).sum(axis=1))
                if np.isnan(reach):
                    near = np.argsort(away, kind="stable")
                    near = near[:np.searchsorted(np.cumsum(held[near]), k) + 1]
                else:
                    near = np.flatnonzero(away <= reach * (1 + 1e-9))  # allows for rounding
                found.append(numbers[near])
            yield pa.array(found, pa.list_(pa.int64()))

    return visits("vec", "reach")


def nearest_in_cells(queries: DataFrame, cells: DataFrame, k: int, block_rows: int = BLOCK_ROWS) -> DataFrame:
    """(query, id, distance, place): the k nearest rows to each query (query, vec, cell) among those of its cells."""
    def blocks(of: DataFrame, name: str) -> DataFrame:
        return of.groupBy("cell").agg(F.ceil(F.count("*") / block_rows).cast("int").alias(name))

    counts = F.broadcast(blocks(cells, "row_blocks").join(blocks(queries, "query_blocks"), "cell"))  # MAX_CELLS rows at most

    def dealt(rows: DataFrame, key: str, own: str, other: str) -> DataFrame:
        """Each row with its own block, once for every block of the other side."""
        own_block = F.pmod(F.xxhash64(key), F.col(f"{own}_blocks")).cast("int").alias(f"{own}_block")
        return rows.join(counts, "cell").select(key, "vec", "cell", own_block, F.explode(
            F.sequence(F.lit(0), F.col(f"{other}_blocks") - 1)).alias(f"{other}_block"))

    def compare(asked: pa.Table, rows: pa.Table) -> pa.Table:
        rows = rows.sort_by("id")
        ids, there, here = rows["id"].to_numpy(), *(points(t["vec"].combine_chunks()) if len(t) else None for t in (rows, asked))
        found = []
        for query, x in zip(asked["query"].to_numpy(), here if len(rows) and len(asked) else ()):
            distance = np.sqrt(((there - x) ** 2).sum(axis=1))
            best = np.argsort(distance, kind="stable")[:k]
            found.append((np.full(len(best), query), ids[best], distance[best]))
        columns = map(np.concatenate, zip(*found)) if found else ([], [], [])
        return pa.table([pa.array(c, t) for c, t in zip(columns, (pa.int64(), pa.int64(), pa.float64()))], ["query", "id", "distance"])

    key = ["cell", "row_block", "query_block"]
    near = dealt(queries, "query", "query", "row").groupBy(*key).cogroup(dealt(cells, "id", "row", "query").groupBy(*key)).applyInArrow(
        compare, "query long, id long, distance double")
    place = F.row_number().over(Window.partitionBy("query").orderBy("distance", "id"))  # k rows per visited block
    return near.withColumn("place", place.cast("long")).where(F.col("place") <= k)


def nearest_rows(queries: DataFrame, rows: DataFrame, k: int, cell_rows: int = CELL_ROWS, block_rows: int = BLOCK_ROWS) -> DataFrame:
    """(query, id, distance, place from 1): the ``k`` rows nearest to each query, or all if there are fewer.

    ``queries`` and ``rows`` have a unique ``id`` (long) and ``vec``, an array of numbers of
    one length without NULLs.  Distances are Euclidean; of equal ones the smaller id comes first.
    """
    asked = stored(queries.select(F.col("id").alias("query"), "vec"), "neighbour-queries")
    cells, first = in_cells(rows.select("id", "vec"), cell_rows), rows.select(F.size("vec")).first()
    if first is None:
        return asked.where("false").select("query", F.col("query").alias("id"), F.lit(0.0).alias("distance"), F.col("query").alias("place"))
    visits = cells_to_visit(cells, first[0], k)

    def visited(some: DataFrame) -> DataFrame:
        return stored(some.select("query", "vec", F.explode(visits).alias("cell")), "neighbour-visits")

    near = nearest_in_cells(visited(asked.withColumn("reach", F.lit(None).cast("double"))), cells, k, block_rows)
    reach = stored(near.groupBy("query").agg(F.max("distance").alias("reach")), "neighbour-reach")
    return nearest_in_cells(visited(asked.join(reach, "query")), cells, k, block_rows)
