"""Readers of the corpus tables and shared-storage scratch tables."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from contextlib import contextmanager

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from demandcast.session import scratch_path


def corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """The table ``name`` of one data folder."""
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def stored(df: DataFrame, purpose: str) -> DataFrame:
    """Write ``df`` to the shared checkpoint folder and return it read back.

    The copy cuts the lineage, survives lost executors, is computed once however often it is
    used, and tells Spark its true size, so that later joins are broadcast only when small.
    """
    path = scratch_path(df.sparkSession, purpose)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


BROADCAST_CONF = "spark.sql.autoBroadcastJoinThreshold"


@contextmanager
def broadcast_up_to(spark: SparkSession, size: str = "32m") -> Iterator[None]:
    """Let Spark broadcast join sides of at most ``size`` in queries that run inside the block.

    For joins of whole texts with a ``stored`` table of keys: Spark reads that table's size from
    its files, sends it to the tasks if it is small enough, and shuffles both sides otherwise.
    """
    before = spark.conf.get(BROADCAST_CONF)
    spark.conf.set(BROADCAST_CONF, size)
    try:
        yield
    finally:
        spark.conf.set(BROADCAST_CONF, before)


#: Rows up to which the smaller side of ``join_few`` is sent to every task.
FEW_ROWS = 1_000_000
#: Bits of a sketch for each key in it, and bits that one key sets: one stranger in 400 passes.
BITS_PER_KEY, BITS_SET = 16, 4


def join_few(rows: DataFrame, few: DataFrame, key: str) -> DataFrame:
    """Inner join of many ``rows`` with the ``stored`` table ``few``, of which most rows match nothing.

    Up to FEW_ROWS rows, ``few`` is sent to the tasks.  A larger one leaves a sketch of its keys, a
    Bloom filter, which drops nearly all rows without a partner before both sides are shuffled.
    """
    n = few.count()
    if n <= FEW_ROWS:
        return rows.join(F.broadcast(few), key)
    return rows.where(_may_hold(few, key, n)(F.xxhash64(key))).join(few, key)


def _may_hold(few: DataFrame, key: str, n: int) -> Callable[[Column], Column]:
    """A filter on the hash of a key: false only for keys that ``few``, of ``n`` rows, doesn't hold."""
    size = 1 << (n * BITS_PER_KEY).bit_length()
    low, step = F.col("h").bitwiseAND(F.lit((1 << 32) - 1)), F.shiftrightunsigned("h", 32).bitwiseOR(F.lit(1))
    places = F.array(*[(low + step * i).bitwiseAND(F.lit(size - 1)) for i in range(BITS_SET)])
    words = (few.select(F.xxhash64(key).alias("h")).select(F.explode(places).alias("place"))
             .groupBy(F.shiftright("place", 6).alias("word"))
             .agg(F.bit_or(F.call_function("shiftleft", F.lit(1).cast("long"), F.col("place").bitwiseAND(F.lit(63)).cast("int"))).alias("bits"))
             .toArrow())
    bits = np.zeros(max(size >> 6, 1), np.int64)
    bits[words["word"].to_numpy()] = words["bits"].to_numpy()
    sketch = few.sparkSession.sparkContext.broadcast(bits.view(np.uint64))

    @F.arrow_udf("boolean")
    def may_hold(hashes: pa.Array) -> pa.Array:
        h = hashes.to_numpy(zero_copy_only=False).view(np.uint64)
        low, step = h & np.uint64((1 << 32) - 1), (h >> np.uint64(32)) | np.uint64(1)
        found = np.ones(len(h), bool)
        for i in range(BITS_SET):
            place = (low + step * np.uint64(i)) & np.uint64(size - 1)
            found &= (sketch.value[place >> np.uint64(6)] >> (place & np.uint64(63)) & np.uint64(1)).astype(bool)
        return pa.array(found)

    return may_hold
