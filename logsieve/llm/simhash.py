"""SimHash near-duplicates: fingerprints, and links between them found at the anchor points of a covering code.

A fingerprint holds, bit by bit, the majority over the hashes of a text's word
shingles, so texts that share most shingles get fingerprints a few bits apart.

To find close fingerprints without comparing all of them, both 32-bit halves
are covered by a Hamming code: each of the 2^26 codewords of length 31 is an
anchor, and every half lies within one bit of exactly one. Two fingerprints at
most ``t`` bits apart have a half that differs in at most ``t // 2`` bits. One of
them stands at the anchor of that half, and the other is copied to every anchor
within ``1 + t // 2`` bits, so the two meet. Fingerprints are compared per anchor.
"""

from __future__ import annotations

from itertools import combinations

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from logsieve.operators.components import connected_components

_CHUNK = 100_000
_LENGTH = 31


def fingerprint(text: bytes | None, shingle: int = 3) -> int:
    """The 64-bit fingerprint of a UTF-8 text, as a signed integer; zero for a text without words.

    A-Z are lower-cased. A text with fewer words than a shingle is one shingle.
    A bit is set when it is set in over half of the shingles' hashes, repeats counted.
    """
    words = (text or b"").lower().split()
    if not words:
        return 0
    runs = zip(*[words[k:] for k in range(shingle)]) if len(words) >= shingle else [words]
    hashes = np.fromiter((xxhash.xxh64_intdigest(b" ".join(r), seed=42) for r in runs), dtype=np.uint64)
    ones = np.zeros(64, dtype=np.int64)
    for start in range(0, len(hashes), _CHUNK):
        bits = np.unpackbits(hashes[start:start + _CHUNK].astype(">u8").view(np.uint8).reshape(-1, 8), axis=1)
        ones += bits.sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(hashes)).view(">i8")[0])


def with_fingerprint(docs: DataFrame, shingle: int = 3, text: str = "text") -> DataFrame:
    """``docs`` with the column ``fingerprint`` (long) of each whole text."""

    @F.pandas_udf("long")
    def of(texts: pd.Series) -> pd.Series:
        return pd.Series([fingerprint(t, shingle) for t in texts], dtype="int64")

    return docs.withColumn("fingerprint", of(F.col(text).cast("binary")))


def _syndrome(half: Column) -> Column:
    """The exclusive or of the positions 1 to 31 of the set bits: 0 at an anchor, else the bit that leads to it."""
    parity = lambda k: F.bit_count(half.bitwiseAND(F.lit(sum(1 << (p - 1) for p in range(1, 32) if p >> k & 1)))) % 2
    return sum((parity(k) * (1 << k) for k in range(1, 5)), parity(0))


def _flips(reach: int) -> list[list[int]]:
    """For each syndrome, the changes of at most ``reach`` bits that lead to an anchor."""
    flips: list[list[int]] = [[] for _ in range(_LENGTH + 1)]
    for n in range(reach + 1):
        for places in combinations(range(1, _LENGTH + 1), n):
            at = 0
            for p in places:
                at ^= p
            flips[at].append(sum(1 << (p - 1) for p in places))
    return flips


def _at_anchors(prints: DataFrame, reach: int, name: str) -> DataFrame:
    """Each fingerprint with every anchor within ``reach`` bits of either half."""
    table = F.array(*[F.array(*[F.lit(m).cast("long") for m in masks]) for masks in _flips(reach)])
    low = F.col("fingerprint").bitwiseAND(F.lit((1 << _LENGTH) - 1))
    high = F.shiftrightunsigned("fingerprint", 32).bitwiseAND(F.lit((1 << _LENGTH) - 1))
    halves = prints.select("fingerprint", F.posexplode(F.array(low, high)).alias("half", "bits"))
    return halves.select(
        F.col("fingerprint").alias(name), "half", "bits", F.explode(F.element_at(table, _syndrome(F.col("bits")) + 1)).alias("flip")
    ).select(name, (F.col("bits").bitwiseXOR(F.col("flip")) * 2 + F.col("half")).alias("anchor"))


def close_pairs(prints: DataFrame, max_distance: int = 2) -> DataFrame:
    """Pairs ``src`` < ``dst`` of distinct ``fingerprint`` values that differ in at most ``max_distance`` (0 to 5) bits.

    No pair is missed. A pair whose halves are both close is returned twice.
    """
    if not 0 <= max_distance <= 5:
        raise ValueError("max_distance must be 0 to 5; copies to anchors multiply beyond that")
    at_home = _at_anchors(prints, 1, "src")
    around = _at_anchors(prints, 1 + max_distance // 2, "dst")
    close = F.bit_count(F.col("src").bitwiseXOR(F.col("dst"))) <= max_distance
    return at_home.join(around, (at_home.anchor == around.anchor) & (F.col("src") < F.col("dst")) & close).select("src", "dst")


def near_duplicate_groups(docs: DataFrame, shingle: int = 3, max_distance: int = 2) -> DataFrame:
    """One row per row of ``docs``: ``doc_id``, ``fingerprint`` (16 hex digits) and ``component_id``.

    Documents link when their fingerprints differ in at most ``max_distance``
    bits; ``component_id`` is the smallest ``doc_id`` reachable over links, the
    document's own included. NULL, empty and blank texts have the fingerprint
    zero and link like others. Rows without a ``doc_id`` link too, and never
    name a group; a group of such rows alone has a NULL ``component_id``.
    Repeated rows stay repeated. Equal fingerprints are first reduced to one row,
    so a group of copies costs no more than a single document in the search.
    """
    prints = with_fingerprint(docs.select("doc_id", "text"), shingle).select("doc_id", "fingerprint").checkpoint()
    classes = prints.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id")).checkpoint()
    labels = connected_components(close_pairs(classes.select("fingerprint"), max_distance))
    linked = classes.join(labels.withColumnRenamed("node", "fingerprint"), "fingerprint").checkpoint()
    smallest = linked.groupBy("label").agg(F.min("first_id").alias("component_id"))
    of_class = classes.join(linked.join(smallest, "label").select("fingerprint", "component_id"), "fingerprint", "left")
    of_class = of_class.select("fingerprint", F.coalesce("component_id", "first_id").alias("component_id"))
    of_class = of_class.checkpoint()  # a join of its own below, so that Spark can split a large group of copies
    return prints.join(of_class, "fingerprint").select(
        "doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id"
    )


def drop_near_duplicates(docs: DataFrame, shingle: int = 3, max_distance: int = 2) -> DataFrame:
    """``docs`` with exactly one row of each near-duplicate group: the one with the smallest ``doc_id``.

    Rows without a ``doc_id`` come last, and among rows that share one, or have
    none, the text's digest decides. So a text is never lost to another that
    merely has the same ``doc_id``.
    """
    digest = F.md5(F.coalesce("text", F.lit("")).cast("binary"))
    row = F.struct(F.col("doc_id").isNull().alias("unnamed"), F.col("doc_id").alias("id"), digest.alias("digest"))
    prints = with_fingerprint(docs.select("doc_id", "text"), shingle).select("fingerprint", row.alias("row"))
    classes = prints.groupBy("fingerprint").agg(F.min("row").alias("row")).checkpoint()
    labels = connected_components(close_pairs(classes.select("fingerprint"), max_distance))
    linked = classes.join(labels.withColumnRenamed("node", "fingerprint"), "fingerprint", "left")
    chosen = linked.groupBy(F.coalesce("label", "fingerprint")).agg(F.min("row").alias("row"))
    whole = docs.select(F.struct("*").alias("doc"), row.alias("row"))
    # Equal structs may hold NULLs, so one column is the key of both steps and texts are shuffled once.
    return whole.join(chosen.select("row"), "row", "left_semi").dropDuplicates(["row"]).select("doc.*")
