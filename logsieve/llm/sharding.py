"""Sharding by jump consistent hashing: a document's shard follows from its key and the number of shards alone.

No table of ranges or ring is kept, and appending a shard moves only the
documents that the new shard takes.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def jump_hash(keys: np.ndarray, shards: int) -> np.ndarray:
    """The shard, 0 to ``shards`` - 1, of each 64-bit key (Lamping and Veach's jump hash)."""
    state = keys.astype(np.uint64)
    shard = np.zeros(len(state), dtype=np.int64)
    jump = np.zeros(len(state), dtype=np.float64)
    moving = np.arange(len(state))
    while len(moving):
        shard[moving] = jump[moving].astype(np.int64)
        state[moving] = state[moving] * np.uint64(2862933555777941757) + np.uint64(1)
        step = float(1 << 31) / ((state[moving] >> np.uint64(33)).astype(np.float64) + 1)
        jump[moving] = np.floor((shard[moving] + 1) * step)
        moving = moving[jump[moving] < shards]
    return shard


def shard_of(key: Column, shards: int) -> Column:
    """The shard of a key column of any type; NULL keys share one shard."""
    if shards < 1:
        raise ValueError("there must be at least one shard")

    @F.pandas_udf("int")
    def of(keys: pd.Series) -> pd.Series:
        return pd.Series(jump_hash(keys.to_numpy(dtype=np.int64), shards), dtype="int32")

    return of(F.xxhash64(key))


def assign_shards(docs: DataFrame, shards: int, key: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per row of ``docs``: the key, ``size``, ``text_crc32``, ``law``, ``shard``, ``slot`` and ``grown_shard``.

    ``size`` is the text's UTF-8 bytes plus one, and ``text_crc32`` its unsigned
    checksum (0 for NULL and empty texts). ``slot`` numbers each shard's rows
    from 0 without gaps. ``grown_shard`` is the shard with one shard more.
    Rows that repeat a key go to the same shard, each to a slot of its own.

    Slots are numbered in two steps, within the pieces in which the table was
    read and by the pieces' row counts, so no task sorts a whole shard.
    """
    content = F.coalesce(F.col(text).cast("binary"), F.lit(b""))
    rows = docs.select(
        key,
        (F.octet_length(content) + 1).cast("long").alias("size"),
        F.crc32(content).alias("text_crc32"),
        shard_of(F.col(key), shards).alias("shard"),
        shard_of(F.col(key), shards + 1).alias("grown_shard"),
        F.spark_partition_id().alias("piece"),
    ).checkpoint()
    counts = rows.groupBy("shard", "piece").agg(F.count(F.lit(1)).alias("n"))
    before = F.sum("n").over(Window.partitionBy("shard").orderBy("piece")) - F.col("n")
    within = F.row_number().over(Window.partitionBy("shard", "piece").orderBy(key, "text_crc32", "size"))
    return (
        rows.withColumn("within", within)
        .join(counts.select("shard", "piece", before.alias("before")), ["shard", "piece"])
        .select(
            key, "size", "text_crc32", F.lit("key").alias("law"), "shard",
            (F.col("before") + F.col("within") - 1).cast("long").alias("slot"), "grown_shard",
        )
    )


def with_shard(docs: DataFrame, shards: int, key: str = "doc_id") -> DataFrame:
    """``docs`` with the column ``shard``, which replaces one of that name."""
    return docs.withColumn("shard", shard_of(F.col(key), shards))


def write_shards(docs: DataFrame, path: str, shards: int, key: str = "doc_id") -> None:
    """Write ``docs`` to ``path``, replacing it, in one folder ``shard=N`` for each shard that has rows."""
    with_shard(docs, shards, key).write.mode("overwrite").partitionBy("shard").parquet(path)
