"""A table of one state per key that micro-batches update in place, a few buckets at a time.

Keys are dealt to buckets by hash.  A batch reads and rewrites only the buckets
of the keys it touches; the files of all others stay.  The new rows of a bucket
go to the next of its three slots, so the rows they replace stay whole until
the batch after next: a stopped batch loses nothing, and a reader is not cut off.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, LongType, StructType

from ledgerline.sources import sinks

SLOTS = 3


class KeyedTable:
    """Rows of ``schema`` at ``path``, updated by numbered batches.

    ``merge`` takes the stored rows of some keys together with new ones and
    returns what they come to; it must not depend on their order, nor drop a key
    altogether.  A repeated batch starts from the rows before it and so gives
    the same result.  The table belongs to the checkpoint of the stream that
    numbers the batches, and keeps its number of buckets for good.
    """

    def __init__(self, path: str, schema: StructType, key: str, merge: Callable[[DataFrame], DataFrame],
                 buckets: int = 64) -> None:
        self.path, self.schema, self.key, self.merge, self.buckets = path, schema, key, merge, buckets

    def _stored(self, spark: SparkSession) -> DataFrame:
        full = StructType([*self.schema.fields]).add("version", LongType()).add("bucket", IntegerType()).add("slot", IntegerType())
        return sinks.read_if_exists(spark, self.path, full)

    def _newest(self, rows: DataFrame) -> dict[int, int]:
        """The slot of each bucket's newest rows: at most one entry per bucket."""
        newest = rows.groupBy("bucket").agg(F.max(F.struct("version", "slot"))["slot"].alias("slot"))
        return {r.bucket: r.slot for r in newest.collect()}

    def _in_slots(self, spark: SparkSession, slots: dict[int, int]) -> DataFrame:
        places: Iterable[int] = (b * SLOTS + s for b, s in slots.items())
        return self._stored(spark).where((F.col("bucket") * SLOTS + F.col("slot")).isin(*places)).select(*self.schema.names)

    def rows(self, spark: SparkSession) -> DataFrame:
        """The current rows; none before the first update."""
        return self._in_slots(spark, self._newest(self._stored(spark)))

    def update(self, changes: DataFrame, batch_id: int) -> None:
        """Merge the rows ``changes`` of batch ``batch_id`` into the table."""
        spark, bucket = changes.sparkSession, F.pmod(F.xxhash64(self.key), F.lit(self.buckets)).cast("int")
        changes = changes.select(*self.schema.names).persist()
        try:
            touched = [r.bucket for r in changes.select(bucket.alias("bucket")).distinct().collect()]
            if not touched:
                return
            earlier = self._newest(self._stored(spark).where(F.col("bucket").isin(touched) & (F.col("version") < batch_id)))
            following = [(earlier.get(b, -1) + 1) % SLOTS for b in range(self.buckets)]
            merged = self.merge(self._in_slots(spark, earlier).unionByName(changes))
            rows = merged.select(*self.schema.names, F.lit(batch_id).cast("long").alias("version"), bucket.alias("bucket"),
                                 F.get(F.array(*map(F.lit, following)), bucket).alias("slot"))
            # Streams that keep state run without adaptive execution, where every task would write a file for every bucket.
            sinks.replace_partitions(rows.repartition("bucket"), self.path, ["bucket", "slot"])
        finally:
            changes.unpersist()
