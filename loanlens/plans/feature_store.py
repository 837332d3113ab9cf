"""A stored instalment feature table kept current by merging late payment batches.

The store keeps each loan's latest payment row, in buckets by loan, and the
features derived from them, in buckets by applicant.  A merge folds a batch's
per-loan latest rows into the stored ones (a ``max`` over the same struct the
batch job uses) and recomputes the applicants the batch touches.  It writes only
the buckets that hold them, and a list of where each bucket's newest rows are; so
a reader sees either all of a merge or none of it.  Merging the same batch twice
yields the same table.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from loanlens.modeling.store import list_saved, mark_saved, timestamped_path
from loanlens.plans.instalments import LATEST_PAYLOAD, features_from_latest, latest_instalment_struct

BUCKETS = 256


def _loan_state(payments: DataFrame) -> DataFrame:
    return payments.where(F.col("NUM_INSTALMENT_NUMBER").isNotNull()).groupBy("SK_ID_PREV").agg(
        latest_instalment_struct().alias("r"))


def _features(loans: DataFrame) -> DataFrame:
    latest = loans.select("SK_ID_PREV", F.col("r.SK_ID_CURR").alias("SK_ID_CURR"),
                          F.col("r.num").alias("LATEST_INSTALMENT_NUMBER"),
                          *[F.col(f"r.{c}").alias(c) for c in LATEST_PAYLOAD])
    return features_from_latest(latest)


class InstalmentFeatureStore:
    """Versioned instalment features under ``root`` on shared storage.

    ``buckets`` must stay the same for as long as the store is used.
    """

    KEYS = {"loans": "SK_ID_PREV", "features": "SK_ID_CURR"}

    def __init__(self, spark: SparkSession, root: str, buckets: int = BUCKETS):
        self.spark = spark
        self.root = root.rstrip("/")
        self.buckets = buckets

    def _bucket(self, key: str) -> Column:
        return F.pmod(F.xxhash64(F.col(key).cast("long")), F.lit(self.buckets)).cast("int")

    def buckets_of(self, rows: DataFrame, table: str) -> set[int]:
        """The buckets of ``table`` that the keys of ``rows`` belong to."""
        return {r[0] for r in rows.select(self._bucket(self.KEYS[table])).distinct().collect()}

    def bucket_folders(self, table: str) -> dict[int, str]:
        """Where the newest rows of each bucket are."""
        versions = list_saved(self.spark, self.root, "version")
        if not versions:
            raise FileNotFoundError(f"no stored instalment features under {self.root}")
        return {r["bucket"]: r["folder"] for r in self.spark.read.parquet(f"{versions[-1]}/{table}-folders").collect()}

    def _read(self, folders: dict[int, str], like: DataFrame) -> DataFrame:
        paths = sorted(folders.values())
        return self.spark.read.schema(like.schema).parquet(*paths) if paths else like.where("false")

    def _write(self, version: str, table: str, rows: DataFrame, old: dict[int, str], touched: set[int]) -> dict[int, str]:
        """Write ``rows``, all that the touched buckets hold from now on."""
        path = f"{version}/{table}"
        key = self._bucket(self.KEYS[table])
        rows.withColumn("_bucket", key).repartition("_bucket").write.partitionBy("_bucket").parquet(path)
        filled = self.buckets_of(self.spark.read.schema(rows.schema).parquet(path), table)
        folders = {b: f for b, f in old.items() if b not in touched} | {b: f"{path}/_bucket={b}" for b in filled}
        self.spark.createDataFrame([*folders.items()], "bucket int, folder string").coalesce(1).write.parquet(f"{path}-folders")
        return folders

    def current(self) -> DataFrame:
        return self._read(self.bucket_folders("features"), _features(_loan_state(self._no_payments())))

    def _no_payments(self) -> DataFrame:
        return self.spark.createDataFrame([], "_seq long, SK_ID_PREV long, SK_ID_CURR long, NUM_INSTALMENT_NUMBER long, "
                                          + ", ".join(f"{c} double" for c in LATEST_PAYLOAD))

    def write_initial(self, payments: DataFrame) -> DataFrame:
        """Store the features of a first load of payment rows."""
        return self._merge(payments, {}, {})

    def merge(self, late_payments: DataFrame) -> DataFrame:
        """Upsert: recompute every applicant with a row in ``late_payments``, or whose loan they move to another one."""
        return self._merge(late_payments, self.bucket_folders("loans"), self.bucket_folders("features"))

    def _merge(self, payments: DataFrame, loan_folders: dict[int, str], feature_folders: dict[int, str]) -> DataFrame:
        version = timestamped_path(self.root, "version")
        _loan_state(payments).write.parquet(f"{version}/batch")
        batch = self.spark.read.parquet(f"{version}/batch")
        touched = self.buckets_of(batch, "loans")
        before = self._read({b: f for b, f in loan_folders.items() if b in touched}, batch)
        merged = before.unionByName(batch).groupBy("SK_ID_PREV").agg(F.max("r").alias("r"))
        loan_folders = self._write(version, "loans", merged, loan_folders, touched)
        owners = payments.select("SK_ID_CURR").union(before.join(batch, "SK_ID_PREV", "left_semi").select("r.SK_ID_CURR"))
        owners.distinct().write.parquet(f"{version}/applicants")
        applicants = self.spark.read.parquet(f"{version}/applicants")
        loans = self._read(loan_folders, batch)
        recomputed = _features(loans.join(applicants, F.col("r.SK_ID_CURR") == applicants["SK_ID_CURR"], "left_semi"))
        touched = self.buckets_of(applicants, "features")
        kept = self._read({b: f for b, f in feature_folders.items() if b in touched}, recomputed).join(applicants, "SK_ID_CURR", "left_anti")
        self._write(version, "features", kept.unionByName(recomputed), feature_folders, touched)
        mark_saved(self.spark, version)
        return self.current()
