"""A feed-forward classifier trained in small batches, spread over partitions.

Every partition goes through its own rows in batches, changing its copy of the
weights by Adam; then the copies are averaged, weighted by rows, and the next
training starts from the average.  So one job covers many steps, and what travels
are weights, not rows.  Indicators of text values are never written out: their
part of the first layer is a look-up of the rows of weights that they select.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

BATCH_ROWS = 250
#: Share of hidden units kept in each training step.
KEEP = 0.6
LEARNING_RATE = 0.001
#: At most so many sums of weights reach the driver.
SUMS_TO_DRIVER = 16
ROWS_SCORED_TOGETHER = 5000
#: Weights changed together, few enough to stay in a processor's cache.
WEIGHTS_TOGETHER = 20_000


@dataclass
class Network:
    """Hidden layers with rectified units, and two outputs whose softmax is the class probability.

    ``groups`` are the numbers of indicators of the text columns, which follow the ``plain`` inputs.
    """

    plain: int
    groups: tuple[int, ...]
    hidden: tuple[int, ...]
    weights: list[np.ndarray]

    @staticmethod
    def new(plain: int, groups: tuple[int, ...], hidden: tuple[int, ...], seed: int) -> "Network":
        draw, widths, weights = np.random.default_rng(seed), [plain + sum(groups), *hidden, 2], []
        for inputs, outputs in zip(widths, widths[1:]):
            fan_in = plain + len(groups) if not weights else inputs  # a row has one indicator per text column at most
            weights += [draw.normal(0, np.sqrt(2 / max(1, fan_in)), (inputs, outputs)), np.zeros(outputs)]
        return Network(plain, tuple(groups), tuple(hidden), weights)

    def selected(self, places: np.ndarray) -> np.ndarray:
        """The first-layer input of each row's indicator per text column; the number of inputs stands for none."""
        starts = self.plain + np.cumsum([0, *self.groups])[:-1]
        return np.where(places >= 0, places + starts, self.plain + sum(self.groups)).astype(np.int64)

    def first_sums(self, values: np.ndarray, selected: np.ndarray) -> np.ndarray:
        sums = values @ self.weights[0][:self.plain] + self.weights[1]
        for column in selected.T:
            known = column < len(self.weights[0])
            sums[known] += self.weights[0][column[known]]
        return sums

    def forward(self, values: np.ndarray, selected: np.ndarray, masks: list | None = None) -> list[np.ndarray]:
        """The outputs of each layer; the last ones are the probabilities of both classes."""
        return self.outputs(self.first_sums(values, selected), masks)

    def outputs(self, first_sums: np.ndarray, masks: list | None = None) -> list[np.ndarray]:
        layers = [first_sums]
        for i in range(1, len(self.weights) // 2):
            np.maximum(layers[-1], 0, out=layers[-1])
            if masks:
                layers[-1] *= masks[i - 1]
            layers.append(layers[-1] @ self.weights[2 * i] + self.weights[2 * i + 1])
        odds = np.exp(layers[-1] - layers[-1].max(axis=1, keepdims=True))
        layers[-1] = odds / odds.sum(axis=1, keepdims=True)
        return layers

    def batch_inputs(self, values: np.ndarray, selected: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The first-layer inputs that a batch uses, and their values in each row: no more indicators than the batch has text values."""
        held, at = np.unique(selected, return_inverse=True)
        indicators = np.zeros((len(values), len(held)))
        indicators[np.arange(len(values))[:, None], at.reshape(selected.shape)] = 1
        known = np.searchsorted(held, len(self.weights[0]))  # "none" comes last
        return np.concatenate([np.arange(self.plain), held[:known]]), np.concatenate([values, indicators[:, :known]], axis=1)

    def slopes(self, values: np.ndarray, selected: np.ndarray, labels: np.ndarray, masks: list) -> list[np.ndarray]:
        """How the mean cross-entropy changes with each weight."""
        used, inputs = self.batch_inputs(values, selected)
        layers, slopes = self.outputs(inputs @ self.weights[0][used] + self.weights[1], masks), []
        error = (layers[-1] - np.stack([1 - labels, labels], axis=1)) / len(labels)
        for i in range(len(self.weights) // 2 - 1, 0, -1):
            slopes = [layers[i - 1].T @ error, error.sum(axis=0), *slopes]
            error = error @ self.weights[2 * i].T
            error *= layers[i - 1] > 0
            error *= masks[i - 1]
        first = np.zeros_like(self.weights[0])
        first[used] = inputs.T @ error
        return [first, error.sum(axis=0), *slopes]

    def train(self, values: np.ndarray, places: np.ndarray, labels: np.ndarray, passes: int, draw: np.random.Generator) -> None:
        """Go through the rows ``passes`` times in a new order, one Adam step per batch."""
        means, squares = [np.zeros_like(w) for w in self.weights], [np.zeros_like(w) for w in self.weights]
        selected, step = self.selected(places), 0
        for _ in range(passes):
            order = draw.permutation(len(labels))
            for at in range(0, len(order), BATCH_ROWS):
                rows, step = order[at:at + BATCH_ROWS], step + 1
                masks = [(draw.random((len(rows), n)) < KEEP) / KEEP for n in self.hidden]
                slopes = self.slopes(values[rows], selected[rows], labels[rows], masks)
                for arrays in zip(self.weights, slopes, means, squares):
                    flat = [a.reshape(-1) for a in arrays]
                    for start in range(0, len(flat[0]), WEIGHTS_TOGETHER):
                        adam_step(*(a[start:start + WEIGHTS_TOGETHER] for a in flat), step)

    def probability(self) -> Column:
        """The probability of class 1 for rows with ``features`` and ``places``."""
        @F.arrow_udf("double")
        def score(features: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
            for values, places in features:
                parts = [self.forward(row_matrix(values.slice(at, ROWS_SCORED_TOGETHER), self.plain),
                                      self.selected(row_matrix(places.slice(at, ROWS_SCORED_TOGETHER), len(self.groups))))[-1][:, 1]
                         for at in range(0, len(values), ROWS_SCORED_TOGETHER)]
                yield pa.array(np.concatenate([np.zeros(0), *parts]))

        return score(F.col("features"), F.col("places"))

    def save(self, spark: SparkSession, path: str) -> None:
        rows = [(i, list(w.shape), w.ravel().tolist()) for i, w in enumerate(self.weights)]
        spark.createDataFrame(rows, "part int, shape array<int>, numbers array<double>").write.parquet(f"{path}/weights")
        spark.createDataFrame([(self.plain, list(self.groups), list(self.hidden))], "plain int, groups array<int>, hidden array<int>") \
            .write.parquet(f"{path}/layout")

    @staticmethod
    def load(spark: SparkSession, path: str) -> "Network":
        layout, parts = spark.read.parquet(f"{path}/layout").first(), spark.read.parquet(f"{path}/weights").collect()
        return Network(layout["plain"], tuple(layout["groups"]), tuple(layout["hidden"]),
                       [np.array(r["numbers"]).reshape(r["shape"]) for r in sorted(parts, key=lambda r: r["part"])])


def adam_step(weights: np.ndarray, slopes: np.ndarray, means: np.ndarray, squares: np.ndarray, step: int) -> None:
    """Change ``weights`` and both running means in place; ``slopes`` is used up."""
    means *= 0.9
    means += 0.1 * slopes
    squares *= 0.999
    slopes *= slopes
    slopes *= 0.001
    squares += slopes
    unbiased = np.sqrt(1 - 0.999 ** step)
    np.sqrt(squares, out=slopes)
    slopes += 1e-8 * unbiased
    np.divide(means, slopes, out=slopes)
    slopes *= LEARNING_RATE * unbiased / (1 - 0.9 ** step)
    weights -= slopes


def row_matrix(lists: pa.Array, width: int) -> np.ndarray:
    """An array of equally long lists as a matrix, with -1 for nulls."""
    return lists.flatten().fill_null(-1).to_numpy(zero_copy_only=False).reshape(len(lists), width)


def fit_network(rows: DataFrame, start: Network, seed: int, passes: int) -> Network:
    """Train ``start`` on each partition of ``rows`` (features, places, label) and average the results by rows.

    A partition is held in memory.  No rows leave the weights as they are.
    """
    schema = "part int, n long, numbers binary"

    def train(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = pa.Table.from_batches(batches).combine_chunks() if (batches := list(batches)) else None
        if table is not None and len(table):
            part = TaskContext.get().partitionId()
            network = Network(start.plain, start.groups, start.hidden, [w.copy() for w in start.weights])
            values, places = (row_matrix(pa.concat_arrays(table[c].chunks), n) for c, n in (("features", start.plain), ("places", len(start.groups))))
            network.train(values, places, table["label"].to_numpy(), passes, np.random.default_rng([seed, part]))
            yield weighted_sum(part, [(len(table), np.concatenate([w.ravel() for w in network.weights]) * len(table))])

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total, n, part = None, 0, 0
        for batch in batches:
            for part, size, numbers in zip(*(c.to_pylist() for c in batch.columns)):
                added = np.frombuffer(numbers)
                total, n = added if total is None else total + added, n + size
        if n:
            yield weighted_sum(part, [(n, total)])

    def weighted_sum(part: int, sums: list[tuple[int, np.ndarray]]) -> pa.RecordBatch:
        return pa.record_batch([pa.array([part] * len(sums), pa.int32()), pa.array([n for n, _ in sums]),
                                pa.array([numbers.tobytes() for _, numbers in sums])], names=["part", "n", "numbers"])

    trained = rows.select("features", "places", "label").mapInArrow(train, schema)
    sums = trained.repartition(SUMS_TO_DRIVER, "part").sortWithinPartitions("part").mapInArrow(add, schema).collect()
    if not sums:
        return start
    sums.sort(key=lambda r: r["part"])
    average = sum(np.frombuffer(r["numbers"]) for r in sums) / sum(r["n"] for r in sums)
    ends = np.cumsum([w.size for w in start.weights])[:-1]
    return Network(start.plain, start.groups, start.hidden,
                   [w.reshape(old.shape) for w, old in zip(np.split(average, ends), start.weights)])
