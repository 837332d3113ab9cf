"""Profiles of deliveries that merge: quantiles over everything received, without reading old deliveries again."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loanlens.operators.statistics import melt

QUANTILES = (0.01, 0.25, 0.5, 0.75, 0.99)
#: Sketch size: ranks are off by about 0.2 %, whatever the number of rows.
SKETCH_SIZE = 1600


def store_profile(spark: SparkSession, root: str, delivery: int, rows: DataFrame, columns: list[str]) -> None:
    """Profile a delivery and store it with those before it, as what is known up to it.

    Deliveries are numbered upwards and stored in that order; ``delivery`` builds on
    the stored one with the next lower number.
    """
    own = melt(rows, [], [(c, F.col(c).cast("double")) for c in columns]).groupBy("FEATURE").agg(
        F.count("*").alias("ROWS"), F.count_if(F.col("VALUE").isNull()).alias("NULLS"),
        F.kll_sketch_agg_double("VALUE", SKETCH_SIZE).alias("sketch"))
    earlier = stored_profiles(spark, root).where(F.col("DELIVERY") < delivery) if delivery > 1 else None
    if earlier is not None:
        last = earlier.agg(F.max("DELIVERY")).first()[0]
        own = own.unionByName(earlier.where(F.col("DELIVERY") == last).drop("DELIVERY")).groupBy("FEATURE").agg(
            F.sum("ROWS").alias("ROWS"), F.sum("NULLS").alias("NULLS"), F.kll_merge_agg_double("sketch", SKETCH_SIZE).alias("sketch"))
    own.coalesce(1).write.parquet(f"{root}/DELIVERY={delivery}")


def stored_profiles(spark: SparkSession, root: str) -> DataFrame:
    return spark.read.parquet(root).withColumn("DELIVERY", F.col("DELIVERY").cast("long"))


def delivery_quantiles(profiles: DataFrame, quantiles: tuple[float, ...] = QUANTILES) -> DataFrame:
    """Rows, missing values and quantiles of each column over all deliveries up to each one."""
    filled = F.col("ROWS") > F.col("NULLS")
    values = F.array(*(F.struct(F.lit(q).alias("QUANTILE"), F.when(filled, F.kll_sketch_get_quantile_double("sketch", F.lit(q))).alias("VALUE"))
                       for q in quantiles))
    return profiles.select("DELIVERY", "FEATURE", "ROWS", "NULLS", F.inline(values)).select(
        "DELIVERY", "FEATURE", "QUANTILE", "ROWS", "NULLS", "VALUE")
