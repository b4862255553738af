"""Language identification: multinomial naive Bayes over hashed character n-grams.

Texts are folded to lower-case letters and single marks for everything else,
and runs of one to three characters are hashed into a fixed number of buckets.
The model is a matrix of log-probabilities, buckets by languages, which is
broadcast. The bucket counts of many texts form a sparse matrix, whose product
with the model's gives the scores of them all. Beyond a few hundred languages the
model is learned, broadcast and applied in blocks of languages, one after the other.
"""

from __future__ import annotations

import sys
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import cache
from math import ceil

import numpy as np
import pandas as pd
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from logsieve.plans.workspace import run_folder
from logsieve.sources.readers import join_path

BUCKET_BITS = 15
BUCKETS = 1 << BUCKET_BITS
#: About how many languages are held in memory together; their matrix takes 75 MB.
BLOCK_LANGUAGES = 300
_CHUNK = 1 << 20
_PRODUCT = 1 << 20
_MIX = (np.uint32(0x9E3779B1), np.uint32(0x85EBCA6B), np.uint32(0xC2B2AE35))


@cache
def _folded() -> np.ndarray:
    """For each code point its lower-case letter, or 0 if it is no letter."""
    table = np.zeros(sys.maxunicode + 1, dtype=np.uint32)
    for point in range(sys.maxunicode + 1):
        char = chr(point)
        if char.isalpha():
            table[point] = ord(char.lower()[0])
    return table


def _buckets(text: str) -> Iterator[np.ndarray]:
    """The buckets of a text's n-grams, in bounded pieces; nothing for a text without letters."""
    points = _folded()[np.frombuffer(text.encode("utf-32-le", "surrogatepass"), dtype=np.uint32)]
    if not points.any():
        return
    points = points[(points > 0) | np.append(True, points[:-1] > 0)]  # one mark between words
    for start in range(0, len(points), _CHUNK):
        piece = points[start:start + _CHUNK + 2]
        mixed = piece * _MIX[0]
        grams = [mixed]
        for n in (1, 2):
            if len(piece) > n:
                mixed = (mixed[:-1] ^ (mixed[:-1] >> 15)) * _MIX[n] + piece[n:]
                grams.append(mixed * _MIX[0])
        own = [g[:_CHUNK] for g in grams]
        yield np.concatenate(own) >> np.uint32(32 - BUCKET_BITS)


def _counts(text: str) -> np.ndarray:
    """How often each bucket occurs in a text."""
    return sum((np.bincount(b, minlength=BUCKETS) for b in _buckets(text)), np.zeros(BUCKETS, dtype=np.int64))


@dataclass(frozen=True)
class LanguageModel:
    """Languages in ascending order, their log-priors, and log-probabilities by bucket and language."""

    languages: tuple[str, ...]
    priors: np.ndarray
    weights: np.ndarray

    def _product(self, rows: list[tuple[np.ndarray, np.ndarray]]) -> np.ndarray:
        """Log-scores, texts by languages, of sparse rows: the buckets that a text has, and how often."""
        starts = np.cumsum([0] + [len(seen) for seen, _ in rows[:-1]])
        entries = self.weights[np.concatenate([seen for seen, _ in rows])]
        entries *= np.concatenate([n for _, n in rows])[:, None]
        return np.add.reduceat(entries, starts, axis=0) + self.priors

    def best(self, texts: Iterable[str | None]) -> list[tuple[str, float, float] | None]:
        """For each text its likeliest language, that language's log-score, and all scores' sum as a multiple of it.

        None for a text without a letter, or if the model has no language.
        """
        found: list[tuple[str, float, float] | None] = []
        rows, places = [], []

        def score() -> None:
            if rows:
                scores = self._product(rows)
                first = scores.argmax(axis=1)
                top = scores[np.arange(len(rows)), first]
                sums = np.exp(scores - top[:, None]).sum(axis=1)
                for place, k, log, total in zip(places, first, top, sums):
                    found[place] = (self.languages[k], float(log), float(total))
                rows.clear(), places.clear()

        size = 0
        for text in texts:
            found.append(None)
            counts = _counts(text or "")
            seen = counts.nonzero()[0]
            if len(seen) and self.languages:
                rows.append((seen, counts[seen]))
                places.append(len(found) - 1)
                size += len(seen) * len(self.languages)
            if size > _PRODUCT:
                score()
                size = 0
        score()
        return found


def fit(labelled: DataFrame, texts_per_language: int = 2000, seed: int = 1, total: int | None = None) -> LanguageModel:
    """Learn from rows of ``labelled`` (``text``, ``lang``) with both present.

    About ``texts_per_language`` texts of each language are used, drawn at
    random, which is enough for stable frequencies of the buckets; smaller
    languages are used whole. If ``labelled`` has only some of the languages,
    ``total`` is the number of labelled texts of them all. The model is held in
    memory, 0.25 MB a language. Without labelled rows it knows no language.
    """
    rows = labelled.select("text", "lang").dropna()
    sizes = {r["lang"]: r["count"] for r in rows.groupBy("lang").count().collect()}
    if not sizes:
        return LanguageModel((), np.zeros(0), np.zeros((BUCKETS, 0)))
    languages = tuple(sorted(sizes))
    share = {lang: min(1.0, texts_per_language / n) for lang, n in sizes.items()}
    sample = rows.sampleBy("lang", share, seed) if min(share.values()) < 1 else rows

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        totals: dict[str, np.ndarray] = {}
        for batch in batches:
            for text, lang in zip(batch["text"], batch["lang"]):
                totals[lang] = totals.get(lang, 0) + _counts(text)
        for lang, n in totals.items():
            seen = n.nonzero()[0]
            yield pd.DataFrame({"lang": lang, "bucket": seen, "n": n[seen]})

    found = sample.mapInPandas(count, "lang string, bucket long, n long").groupBy("lang", "bucket").sum("n").toPandas()
    counts = np.zeros((BUCKETS, len(languages)))
    counts[found["bucket"], np.searchsorted(np.array(languages, dtype=object), found["lang"])] = found["sum(n)"]
    counts += 0.5
    amount = np.array([sizes[lang] for lang in languages])
    return LanguageModel(languages, np.log(amount / (total or amount.sum())), np.log(counts / counts.sum(axis=0)))


_BEST = "struct<lang: string, log: double, sum: double>"


def _best(shared: Broadcast, text: Column) -> Column:
    @F.pandas_udf(_BEST)
    def of(texts: pd.Series) -> pd.DataFrame:
        found = [b or (None, None, None) for b in shared.value.best(texts)]
        return pd.DataFrame(found, columns=["lang", "log", "sum"]).astype({"log": float, "sum": float})

    return of(text)


def _better(a: Column, b: Column) -> Column:
    """The likelier of two blocks' best languages, with the sum of the scores of both; on a tie the first by name."""
    first = (a["log"] > b["log"]) | ((a["log"] == b["log"]) & (a["lang"] < b["lang"]))
    top = F.greatest(a["log"], b["log"])
    both = a["sum"] * F.exp(a["log"] - top) + b["sum"] * F.exp(b["log"] - top)
    merged = F.struct(F.when(first, a["lang"]).otherwise(b["lang"]).alias("lang"), top.alias("log"), both.alias("sum"))
    return F.when(a["lang"].isNull(), b).when(b["lang"].isNull(), a).otherwise(merged)


def with_language(docs: DataFrame, labelled: DataFrame, block_languages: int = BLOCK_LANGUAGES, **options) -> DataFrame:
    """``docs`` with ``lang_pred``, the likeliest language of each whole ``text``, and ``score``, its posterior probability.

    The languages are those of ``labelled``; see ``fit`` for it and the options.
    A text without a letter, NULL included, gets ``und`` and 0, and so does every
    text if nothing is labelled. Repeated rows are each scored, and columns that
    already have the two names are replaced. Between blocks of languages
    the rows are written to a folder of this run.
    """
    spark, folder = docs.sparkSession, None
    rows = labelled.select("text", "lang").dropna()
    languages, total = rows.groupBy("lang").count().agg(F.count(F.lit(1)), F.sum("count")).first()
    blocks = max(1, ceil(languages / block_languages))
    found = docs.withColumn("__best", F.lit(None).cast(_BEST))
    for block in range(blocks):
        part = rows.filter(F.pmod(F.xxhash64("lang"), F.lit(blocks)) == block) if blocks > 1 else rows
        shared = spark.sparkContext.broadcast(fit(part, total=total, **options))
        best = _best(shared, F.col("text"))
        found = found.withColumn("__best", _better(F.col("__best"), best) if block else best)
        if block < blocks - 1:
            folder = folder or run_folder(spark, "languages")
            path = join_path(folder, f"block-{block}")
            found.write.parquet(path)
            shared.destroy()
            found = spark.read.schema(found.schema).parquet(path)
    known = F.col("__best.lang").isNotNull()
    return found.withColumns({
        "lang_pred": F.when(known, F.col("__best.lang")).otherwise("und"),
        "score": F.when(known, 1 / F.col("__best.sum")).otherwise(0.0),
    }).drop("__best")
