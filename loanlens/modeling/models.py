"""Classifiers for default scoring and a uniform way to score with them.

Training data is a DataFrame with a key, a label and the columns that a fitted
preparation gives: ``features``, and ``places`` and ``split_places`` for text columns.  The trees are
MLlib's and read them as one vector.  The rows never leave the executors.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import OneHotEncoder, VectorAssembler, VectorSizeHint
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loanlens.modeling.network import Network, fit_network

ROWS_PER_PARTITION = 20_000

# Hidden layer widths of the network classifier.
NETWORK_HIDDEN = (286, 286, 143, 72, 36)


def as_training_rows(df: DataFrame, plain: int = 0, groups: tuple[int, ...] = (), label: str = "TARGET") -> DataFrame:
    """Add MLlib's ``label`` (double) and ``vec`` (vector) columns.

    ``vec`` holds the ``plain`` numbers in ``features``, then one indicator per common
    value of each text column, as ``split_places`` tells; ``groups`` are the numbers of these values.
    """
    out = df.withColumn("vec", array_to_vector(F.col("features")))
    used = {f"_place_{i}": (i, size) for i, size in enumerate(groups) if size}
    if used:
        # A place behind the last one is unknown to the encoder, and so gives no indicator.
        encoder = OneHotEncoder(inputCols=[*used], outputCols=[f"{c}_hot" for c in used], handleInvalid="keep").fit(
            df.sparkSession.createDataFrame([tuple(float(size - 1) for _, size in used.values())], [*used]))
        out = out.withColumns({c: F.coalesce(F.get("split_places", F.lit(i)), F.lit(size)).cast("double") for c, (i, size) in used.items()})
        out = VectorSizeHint(inputCol="vec", size=plain, handleInvalid="optimistic").transform(encoder.transform(out))
        out = VectorAssembler(inputCols=["vec", *encoder.getOutputCols()], outputCol="_all").transform(out)
        out = out.select(*(F.col(f"`{c}`") for c in df.columns), F.col("_all").alias("vec", metadata={}))
    if label in df.columns:
        out = out.withColumn("label", F.col(label).cast("double"))
    return out


def train_boosted_trees(rows: DataFrame, seed: int, rounds: int = 100, step: float = 0.1, depth: int = 5,
                        min_rows_per_leaf: int = 1, key: str = "SK_ID_CURR"):
    """Gradient-boosted trees on log loss.  Depth 5 caps a tree at 32 leaves (about the intended 23).

    Split points come from a sample drawn partition by partition, so the rows
    are laid out by ``key`` first: the model does not depend on how they arrive.
    """
    parts = -(-rows.count() // ROWS_PER_PARTITION) or 1
    # The fit reads its rows several times, and would lay them out anew for some of them.
    rows = rows.select(key, "vec", "label").repartition(parts, key).sortWithinPartitions(key).persist(StorageLevel.DISK_ONLY)
    gbt = GBTClassifier(featuresCol="vec", labelCol="label", maxIter=rounds, stepSize=step, maxDepth=depth,
                        minInstancesPerNode=min_rows_per_leaf, lossType="logistic", seed=seed,
                        checkpointInterval=10, cacheNodeIds=False)
    try:
        return gbt.fit(rows)
    finally:
        rows.unpersist()


def train_network(rows: DataFrame, start: Network, seed: int, passes: int = 10, key: str = "SK_ID_CURR") -> Network:
    """Train a feed-forward classifier on from the weights of ``start``.

    Its batches follow the order of rows, so they are laid out by ``key`` first, as for the trees.
    """
    parts = -(-rows.count() // ROWS_PER_PARTITION) or 1
    return fit_network(rows.repartition(parts, key).sortWithinPartitions(key), start, seed, passes)


def class_probability(model, rows: DataFrame, keep: list[str]) -> DataFrame:
    """``keep`` columns plus PROBABILITY (class 1) and PREDICTION (1 when PROBABILITY > 0.5)."""
    if isinstance(model, Network):
        scored = rows.select(*keep, model.probability().alias("PROBABILITY"))
    else:
        scored = model.transform(rows).select(*keep, vector_to_array(F.col("probability"))[1].alias("PROBABILITY"))
    return scored.withColumn("PREDICTION", F.when(F.col("PROBABILITY") > 0.5, F.lit(1)).otherwise(F.lit(0)).cast("long"))
