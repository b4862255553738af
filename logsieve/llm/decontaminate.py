"""Benchmark decontamination: find benchmark items in documents, edited copies included.

Edit distance is turned into Hamming distance by the CGK embedding: a pointer
walks along the words and a random bit, hashed from step and word, says whether
it moves on. Two runs of words a few edits apart fall into step again, so most
of what their pointers see is equal. Sampling a few steps gives a hash that such
runs share with a fair chance, and repeating this with fresh bits brings the
chance of missing one below a target.

A walk sees only a few words, so walks start at every word of an item and at
every word of a document that could belong to one. Wherever the edits of a
passage lie, walks over its intact parts meet. Where they do, the item is laid
over the document and verified by edit distance.

Items of fewer than five words allow no edit, so they are looked up as they stand.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass, field
from functools import reduce
from itertools import chain, count
from math import ceil, log

import numpy as np
import pandas as pd
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from logsieve.plans.workspace import run_folder
from logsieve.sources.readers import join_path

HIT = "array<struct<item_id: bigint, start: int, n_words: int, edits: int>>"
#: Fewer words allow no edit, and stand in many documents that have nothing to do with a benchmark.
FEWEST_WORDS = 5
#: Characters of benchmark items that are searched for together; their index takes about 80 times as many bytes.
BLOCK_CHARS = 2_000_000
_SAMPLES = 5
_STEPS = 15
_BATCH_WORDS = 200_000
_AGREE = 0.8


def _edits_up_to(item: np.ndarray, words: np.ndarray, anywhere: bool = False) -> np.ndarray:
    """For each end in ``words``, the least edits between ``item`` and the words up to it, from the first or from anywhere."""
    steps = np.arange(len(words) + 1)
    row = np.zeros_like(steps) if anywhere else steps
    for k, word in enumerate(item, 1):
        best = np.empty_like(row)
        best[0] = k
        best[1:] = np.minimum(row[1:] + 1, row[:-1] + (words != word))
        row = np.minimum.accumulate(best - steps) + steps
    return row


def edit_distance(item: np.ndarray, words: np.ndarray) -> tuple[int, int]:
    """The least number of word edits between ``item`` and a prefix of ``words``, and that prefix's length."""
    row = _edits_up_to(item, words)
    end = int(row.argmin())
    return int(row[end]), end


def closest_part(item: np.ndarray, words: np.ndarray, most: int) -> tuple[int, int, int] | None:
    """Edits, start and length of the part of ``words`` closest to ``item``; None if it takes over ``most`` edits."""
    row = _edits_up_to(item, words, anywhere=True)
    end = int(row.argmin())
    if row[end] > most:
        return None
    length = int(np.flatnonzero(_edits_up_to(item[::-1], words[:end][::-1]) == row[end])[-1])
    return int(row[end]), end - length, length


def _random_bits(words: np.ndarray, seed: int) -> Iterator[np.ndarray]:
    """Without end, fresh random bits for each word number, the same for equal words: one bit per step from the lowest."""
    for block in count(seed << 20):
        bits = (words.astype(np.uint64) + np.uint64(block << 32)) * np.uint64(0x9E3779B97F4A7C15)
        bits = (bits ^ (bits >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
        bits = (bits ^ (bits >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
        bits ^= bits >> np.uint64(32)
        for used in range(0, 64 - _STEPS, _STEPS):
            yield (bits >> np.uint64(used)).astype(np.int64)


@dataclass
class _Family:
    """Items that are hashed alike: by walks of equally many steps, of which ``samples`` are kept, per repetition.

    ``keys`` has the sorted hashes of each repetition, ``items`` and ``places`` the item and word each walk began at.
    """

    samples: np.ndarray
    windows: dict[int, int] = field(default_factory=dict)
    keys: list[np.ndarray] = field(default_factory=list)
    items: list[np.ndarray] = field(default_factory=list)
    places: list[np.ndarray] = field(default_factory=list)

    def hashes(self, words: np.ndarray, bits: np.ndarray, starts: np.ndarray, repetition: int) -> tuple[np.ndarray, ...]:
        """The sampled part of the walk that begins at each start, and where the first and last words in it stand."""
        at, key = starts.copy(), np.zeros(len(starts), dtype=np.int64)
        wanted, first = set(self.samples[repetition].tolist()), starts
        for step in range(max(wanted) + 1):
            if step:
                at += (bits[at] >> (step - 1)) & 1
            if step in wanted:
                key = key * 1_000_003 + words[at]
            if step == min(wanted):
                first = at.copy()
        return key, first, at


class PassageIndex:
    """Benchmark items prepared for search in texts.

    ``share`` is the largest part of an item's words that may be edited, and
    ``recall`` the chance aimed at of finding a passage where one walk agrees
    with the item's at 80% of the steps; an unedited passage is always found.
    Items of fewer than ``fewest_words`` words are left out.
    """

    def __init__(
        self, items: list[tuple[int, str | None]], share: float = 0.2, recall: float = 0.9999, seed: int = 1, fewest_words: int = 1
    ):
        split = [(item, (text or "").lower().split()) for item, text in items]
        split = [(item, words) for item, words in split if len(words) >= max(fewest_words, 1)]
        self.numbers = {w: k for k, w in enumerate(sorted({w for _, words in split for w in words}), 1)}
        self.ids = [item for item, _ in split]
        self.words = [np.array([self.numbers[w] for w in words], dtype=np.int64) for _, words in split]
        self.lengths = np.array([len(words) for words in self.words], dtype=np.int64)
        self.most = (share * self.lengths).astype(np.int64)
        self.different = [frozenset(words.tolist()) for words in self.words]
        self.repetitions = repetitions = ceil(log(1 - recall) / log(1 - _AGREE**_SAMPLES))
        draw = np.random.default_rng(seed)
        self.seed = seed
        self.short: dict[tuple[int, ...], list[int]] = {}
        by_steps: dict[int, list[int]] = {}
        for k, words in enumerate(self.words):  # 5, 10 or 15 steps, so that texts are walked three times at most
            if len(words) < FEWEST_WORDS:
                self.short.setdefault(tuple(words.tolist()), []).append(k)
                continue
            by_steps.setdefault(min(len(words), _STEPS) // _SAMPLES * _SAMPLES, []).append(k)
        self.families = []
        for steps, members in sorted(by_steps.items()):
            stretch = steps // _SAMPLES  # one sample from each, since samples close together see the same word
            family = _Family(draw.integers(0, stretch, (repetitions, _SAMPLES)) + stretch * np.arange(_SAMPLES))
            for k in members:  # items of about one length share a window: the shortest's, less what may be cut out
                edits = int(self.most[k])
                length = len(self.words[k]) - edits
                family.windows[edits] = min(length, family.windows.get(edits, length))
            line = np.concatenate([np.append(self.words[k], [0] * _STEPS) for k in members])
            lengths = np.array([len(self.words[k]) for k in members])
            ends = np.cumsum(lengths + _STEPS) - _STEPS
            starts = np.flatnonzero(line)
            member = np.repeat(np.arange(len(members)), lengths)
            # One or two words are too common to search for, unless edits may leave no three in a row.
            most = self.most[members]
            reach = np.minimum(2, np.ceil((lengths - most) / (most + 1)).astype(np.int64) - 1)
            for repetition, bits in zip(range(repetitions), _random_bits(line, seed)):
                keys, first, last = family.hashes(line, bits, starts, repetition)
                useful = np.flatnonzero((last < ends[member]) & (last - first >= reach[member]))
                order = useful[np.argsort(keys[useful], kind="stable")]
                family.keys.append(keys[order])
                family.items.append(np.array(members)[member[order]])
                family.places.append((starts - (ends - lengths)[member])[order])
            self.families.append(family)

    def _candidates(self, words: np.ndarray, begins: np.ndarray) -> set[tuple[int, int, int]]:
        """Text (by number in ``begins``), item and where the item would begin, for walks that share a hash.

        Walks begin at the words of windows with enough words of the benchmark to hold an item.
        """
        unknown = np.concatenate(([0], np.cumsum(words == 0)))
        walks = []
        for family in self.families:
            change = np.zeros(len(words) + 1, dtype=np.int64)
            for edits, length in family.windows.items():
                if len(words) >= length:
                    possible = unknown[length:] - unknown[:-length] <= edits
                    change[:len(possible)] += possible
                    change[length:length + len(possible)] -= possible
            walks.append(np.flatnonzero((np.cumsum(change[:-1]) > 0) & (words > 0)))
        found = set()
        for repetition, bits in zip(range(self.repetitions), _random_bits(words, self.seed)):
            for family, starts in zip(self.families, walks):
                keys = family.keys[repetition]
                hashes, _, _ = family.hashes(words, bits, starts, repetition)
                first = np.searchsorted(keys, hashes)
                hits = np.flatnonzero(keys[np.minimum(first, len(keys) - 1)] == hashes)
                first = first[hits]
                same = np.searchsorted(keys, hashes[hits], "right") - first
                entry = np.repeat(first - np.cumsum(same) + same, same) + np.arange(same.sum())
                start, item = np.repeat(starts[hits], same), family.items[repetition][entry]
                begin, length, most = start - family.places[repetition][entry], self.lengths[item], self.most[item]
                # Edits move either end by ``most`` at the most, so what lies between is in the passage.
                inner = np.clip(np.stack((begin + most, begin + length - most)), 0, len(words))
                fits = unknown[inner[1]] - unknown[inner[0]] <= most
                text = np.searchsorted(begins, start[fits], "right") - 1
                found.update(zip(text.tolist(), item[fits].tolist(), begin[fits].tolist()))
        return found

    def _short_items(self, line: list[int]) -> Iterator[tuple[int, int, int]]:
        """Start, length and item of every short item in ``line``; of an item's overlapping places the first."""
        for length in sorted({len(words) for words in self.short}):
            free: dict[int, int] = {}
            for start, words in enumerate(zip(*(line[k:] for k in range(length)))):
                for item in self.short.get(words, ()):
                    if free.get(item, 0) <= start:
                        free[item] = start + length
                        yield start, length, item

    def find(self, texts: Iterable[str | None]) -> list[list[tuple[int, int, int, int]]]:
        """For each text its passages: item, first word, number of words and edits.

        Of overlapping passages of one item only the closest is kept.
        """
        number = self.numbers.get
        results: list[list[tuple[int, int, int, int]]] = []
        waiting: list[list[int]] = []
        size = 0
        for text in texts:
            waiting.append([number(w, 0) for w in (text or "").lower().split()])
            size += len(waiting[-1])
            if size > _BATCH_WORDS:
                results += self._find(waiting)
                waiting, size = [], 0
        return results + self._find(waiting)

    def _find(self, texts: list[list[int]]) -> list[list[tuple[int, int, int, int]]]:
        gap = [0] * _STEPS  # walks don't run into the next text
        words = np.fromiter(chain(gap, chain.from_iterable(chain(t, gap) for t in texts)), dtype=np.int64)
        lengths = np.array([len(t) for t in texts], dtype=np.int64)
        ends = np.cumsum(lengths + _STEPS)
        begins = ends - lengths
        line, near, exact = words.tolist(), set(), {}
        for text, item, begin in self._candidates(words, begins):
            wanted = self.words[item]
            most = int(self.most[item])
            if any(abs(begin - start) <= most for start in exact.get((text, item), ())):
                continue
            first, last = max(begin - most, int(begins[text])), min(begin + len(wanted) + most, int(ends[text]))
            if len(self.different[item].difference(line[first:last])) > most:  # each missing word takes an edit
                continue
            part = closest_part(wanted, words[first:last], most)
            if part:
                edits, start, length = part
                near.add((edits, first + start, length, item))
                if edits == 0:
                    exact.setdefault((text, item), set()).add(first + start)
        results: list[list[tuple[int, int, int, int]]] = [[] for _ in texts]
        taken: dict[tuple[int, int], list[tuple[int, int]]] = {}
        for edits, start, length, item in sorted(near):
            text = int(np.searchsorted(begins, start, "right")) - 1
            others = taken.setdefault((text, item), [])
            if all(start >= b or start + length <= a for a, b in others):
                others.append((start, start + length))
                results[text].append((self.ids[item], start - int(begins[text]), length, edits))
        for start, length, item in self._short_items(line):
            text = int(np.searchsorted(begins, start, "right")) - 1
            results[text].append((self.ids[item], start - int(begins[text]), length, 0))
        return [sorted(r) for r in results]


def _blocks(benchmark: DataFrame, block_chars: int) -> Iterator[list[tuple[int, str | None]]]:
    """The items of the whole benchmark in blocks of about ``block_chars`` characters; none for a benchmark without text."""
    items = benchmark.select(F.col("item_id").cast("long"), "text")
    blocks = ceil((items.agg(F.sum(F.length("text"))).first()[0] or 0) / block_chars)
    part = F.pmod(F.xxhash64("item_id", "text"), F.lit(max(blocks, 1)))
    return ([tuple(r) for r in items.filter(part == k).collect()] for k in range(blocks))


def _searched(
    docs: DataFrame, benchmark: DataFrame, block_chars: int, fewest_words: int, search: Callable[[DataFrame, Column], DataFrame], narrowing: bool
) -> list[DataFrame]:
    """``search(docs, passages)`` for each block of the benchmark; if ``narrowing``, each takes the result before it as its ``docs``.

    Results of all blocks but the last are written at once, after which the
    block's index is released, so that memory holds one index however many there are.
    """
    spark, found, folder = docs.sparkSession, [], None
    blocks = _blocks(benchmark, block_chars)
    block = next(blocks, None)
    while block is not None:
        shared, following = spark.sparkContext.broadcast(PassageIndex(block, fewest_words=fewest_words)), next(blocks, None)
        result = search(docs, _passages(shared))
        if following is not None:
            folder = folder or run_folder(spark, "decontamination")
            path = join_path(folder, f"block-{len(found)}")
            result.write.parquet(path)
            shared.destroy()
            result = spark.read.schema(result.schema).parquet(path)
        found.append(result)
        docs, block = (result if narrowing else docs), following
    return found


def _passages(shared: Broadcast) -> Column:
    @F.pandas_udf(HIT)
    def of(texts: pd.Series) -> pd.Series:
        names = ("item_id", "start", "n_words", "edits")
        return pd.Series([[dict(zip(names, hit)) for hit in hits] for hits in shared.value.find(texts)], dtype=object)

    return of("text")


def find_passages(docs: DataFrame, benchmark: DataFrame, block_chars: int = BLOCK_CHARS, fewest_words: int = 1) -> DataFrame:
    """One row per passage of ``docs`` that holds an item of ``benchmark`` (``item_id``, ``text``).

    At most a fifth of the item's words may be edited; case and white space
    don't count. Returned: ``doc_id``, ``item_id``, ``start`` (the passage's
    first word in the document), ``n_words`` and ``edits``. Items of fewer than
    ``fewest_words`` words are not searched for; equal items are each reported.
    NULL texts hold nothing, and repeated rows give repeated passages. A large
    benchmark is searched for in blocks, one after the other.
    """
    hits = lambda rows, passages: rows.select("doc_id", F.explode(passages).alias("hit")).select("doc_id", "hit.*")
    found = _searched(docs, benchmark, block_chars, fewest_words, hits, narrowing=False)
    return reduce(DataFrame.union, found) if found else hits(docs, F.lit(None).cast(HIT))


def drop_contaminated(docs: DataFrame, benchmark: DataFrame, block_chars: int = BLOCK_CHARS, fewest_words: int = FEWEST_WORDS) -> DataFrame:
    """``docs`` without the documents that hold a benchmark item of at least ``fewest_words`` words; see ``find_passages``."""
    clean = lambda rows, passages: rows.filter(F.size(passages) == 0)
    found = _searched(docs, benchmark, block_chars, fewest_words, clean, narrowing=True)
    return found[-1] if found else docs
