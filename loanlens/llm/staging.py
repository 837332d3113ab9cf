"""Written intermediate tables: they cut lineage, and a lost executor costs one stage at most."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loanlens.session import work_root


def staged(df: DataFrame, purpose: str) -> DataFrame:
    """Write ``df`` to a new folder of the shared working storage and return it as read back."""
    path = f"{work_root(df.sparkSession)}/{purpose}-{uuid.uuid4().hex[:12]}"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def numbered(docs: DataFrame, purpose: str) -> DataFrame:
    """A written copy of ``docs`` as (doc, row): all columns in one, and a number for each row.

    The number tells rows apart where keys are missing or repeated.
    """
    return staged(docs.select(F.struct(*(F.col(f"`{c}`") for c in docs.columns)).alias("doc"),
                              F.monotonically_increasing_id().alias("row")), purpose)


def named_texts(rows: DataFrame, key: str, text: str) -> DataFrame:
    """(name, body) of ``numbered`` rows: names are unique and sort by key, rows without one last."""
    given = F.col("doc")[key]
    return rows.select(F.struct(given.isNull().alias("unnamed"), given.alias("key"), "row").alias("name"),
                       F.col("doc")[text].alias("body"))
