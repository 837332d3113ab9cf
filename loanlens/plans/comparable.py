"""Training applicants that resemble a new one, for case review and to spot repeated applications."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loanlens.operators.neighbours import nearest_rows
from loanlens.plans.preparation import scaled_columns


def comparable_applicants(train: DataFrame, test: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` training applicants nearest to each test applicant in its scaled numeric columns, and their labels."""
    both, columns = scaled_columns(train, test)
    rows = both.select("SPLIT", F.col("SK_ID_CURR").alias("id"), F.array(*(value for _, value in columns)).alias("vec"))
    near = nearest_rows(rows.where("SPLIT = 'test'"), rows.where("SPLIT = 'train'"), k)
    labels = train.select(F.col("SK_ID_CURR").alias("id"), F.col("TARGET").alias("COMPARABLE_TARGET"))
    return near.join(labels, "id").select(F.col("query").alias("SK_ID_CURR"), F.col("id").alias("COMPARABLE_ID"), F.col("place").alias("RANK"),
                                          F.col("distance").alias("DISTANCE"), "COMPARABLE_TARGET")
