"""Tables that change a little at a time, kept in buckets of a key.

A version of such a table is a list that names the part where each bucket was last written. A batch reads
and writes only the buckets of the keys it names; all other buckets stay where they are. The list goes
into the batch's commit marker, so that a failed batch leaves the version before it in force.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from ledgerflow.plans import storage


class BucketedTable:
    """The table in ``folder`` whose rows are spread over ``count`` buckets by a hash of ``key``."""

    def __init__(self, spark: SparkSession, folder: str, key: str, schema: str, count: int):
        self.spark, self.folder, self.key, self.schema, self.count = spark, folder, key, schema, count

    def _bucket(self) -> Column:
        return F.pmod(F.xxhash64(self.key), F.lit(self.count)).cast("int")

    def buckets_of(self, rows: DataFrame) -> set[str]:
        """The buckets that the keys of ``rows`` belong to, ``count`` at most."""
        return {str(row[0]) for row in rows.select(self._bucket()).distinct().collect()}

    def read(self, version: dict[str, str], only: set[str] | None = None) -> DataFrame:
        """The rows of a version, of the buckets ``only`` if given."""
        paths = [f"{self.folder}/{part}/bucket={bucket}" for bucket, part in version.items() if only is None or bucket in only]
        return self.spark.read.parquet(*paths) if paths else self.spark.createDataFrame([], self.schema)

    def write(self, rows: DataFrame, part: str, version: dict[str, str], touched: set[str]) -> dict[str, str]:
        """Store ``rows``, which are all rows of the ``touched`` buckets, as ``part``; returns the next version."""
        placed = rows.withColumn("bucket", self._bucket()).repartition(self.count, "bucket")
        placed.write.mode("errorifexists").partitionBy("bucket").parquet(f"{self.folder}/{part}")
        written = [name.removeprefix("bucket=") for name in storage.names(self.spark, f"{self.folder}/{part}") if name.startswith("bucket=")]
        return {bucket: at for bucket, at in version.items() if bucket not in touched} | dict.fromkeys(written, part)
