"""Alignment of two tokenizers over a corpus, with an inverted index of bitmaps from token pairs to documents.

Two tokenizers cut the same bytes differently. Wherever a token of the one
overlaps a token of the other the two are linked, and how often a pair of ids is
linked over the whole corpus tells how well one token stands for the other.

Documents are numbered within blocks. For each pair of ids a block keeps bitmaps
of its documents, one for each binary digit of how often the document links the
pair. The bitmaps' union counts a pair's documents, and their bits, weighed by
digit, count its links. Read the other way, the same bitmaps carry each pair's
count back to the documents, so no text is tokenized twice and no list of links
is ever shuffled.
"""

from __future__ import annotations

import hashlib
import json
import re
from collections.abc import Iterator
from functools import cached_property, lru_cache

import numpy as np
import pandas as pd
import pyarrow as pa
import sentencepiece
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema
from tokenizers import Tokenizer

from logsieve.plans.workspace import run_folder

#: How a byte-level vocabulary splits a text before it merges bytes.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

#: Runs of white space that are too long for the faster library; it fails at about a million.
_LONG = 500_000
_LONG_SPACE = re.compile(rf"\s{{{_LONG}}}")

#: A block is closed once its documents have this many links, or number this many.
_BLOCK_LINKS, _BLOCK_DOCS = 4_000_000, 1 << 16
#: Texts are aligned together up to this many characters.
_TOGETHER = 2_000_000

_ALIGNED = pa.schema([
    *[(name, pa.int64()) for name in ("block", "place", "doc_id", "n_a", "n_b", "n_groups", "n_links")], ("groups_sha256", pa.string()),
    ("pair", pa.int64()), ("planes", pa.list_(pa.binary())),
])


def _byte_of() -> dict[str, int]:
    """The byte that each character of a byte-level vocabulary stands for: itself if printable, else numbered from U+0100."""
    shown = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    hidden = [b for b in range(256) if b not in shown]
    return {chr(b): b for b in shown} | {chr(256 + k): b for k, b in enumerate(hidden)}


class Aligner:
    """Two tokenizers, the bytes of their tokens, and the alignment of texts by them.

    ``bpe`` is the JSON file of a byte-level vocabulary whose ids are in the
    order of its merges, ``pieces`` a SentencePiece model that puts a space before a text.
    """

    def __init__(self, bpe: bytes, pieces: bytes):
        self._bpe_file = bpe
        described, byte_of = json.loads(bpe), _byte_of()
        special = {t["id"] for t in described["added_tokens"] if t["special"]}
        ranks = {bytes(map(byte_of.get, p)): k for p, k in described["model"]["vocab"].items() if k not in special}
        self._bpe = tiktoken.Encoding("bytes", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={})
        self._pieces = sentencepiece.SentencePieceProcessor(model_proto=pieces)
        names = [self._pieces.id_to_piece(k) for k in range(self._pieces.get_piece_size())]
        self.b_bytes = [
            bytes([int(name[3:5], 16)]) if self._pieces.is_byte(k) else name.replace("▁", " ").encode() for k, name in enumerate(names)
        ]
        self.a_bytes = [b""] * (max(ranks.values()) + 1)
        for token, k in ranks.items():
            self.a_bytes[k] = token
        self._a_length, self._b_length = (np.array([len(t) for t in side]) for side in (self.a_bytes, self.b_bytes))
        width = len(str(max(len(self.a_bytes), len(self.b_bytes))))
        numbers = [str(k).encode().ljust(width + 1, b"\0") for k in range(max(len(self.a_bytes), len(self.b_bytes)))]
        self._digits = np.frombuffer(b"".join(numbers), dtype=np.uint8).reshape(-1, width + 1)

    @cached_property
    def _plain(self) -> Tokenizer:
        """The same vocabulary in a library three times slower, for texts whose white space the faster one can't split."""
        plain = Tokenizer.from_buffer(self._bpe_file)
        plain.encode_special_tokens = True
        return plain

    def tokens(self, text: str | None) -> tuple[list[int], list[int]]:
        """Both tokenizers' ids; none where the text is NULL or empty, or where the tokens' bytes don't give it back."""
        if not text:
            return [], []
        whole = f" {text}".encode("utf-8", "replace")
        b = self._pieces.encode(text)
        if len(text) > _LONG and _LONG_SPACE.search(text):
            a = self._plain.encode(f" {text}", add_special_tokens=False).ids
        else:
            a = self._bpe.encode_ordinary(f" {text}")
        same = b"".join([self.a_bytes[k] for k in a]) == whole == b"".join([self.b_bytes[k] for k in b])
        return (a, b) if same else ([], [])

    def align(self, texts: list[str | None]) -> tuple[dict[str, np.ndarray | list], np.ndarray, np.ndarray]:
        """Columns with each text's counts and digest, then each link's text (its place in ``texts``) and pair of ids.

        The texts are laid end to end, where both tokenizers have a token's end. Every
        stretch between two neighbouring ends, of either side, is one link.
        """
        both = [self.tokens(text) for text in texts]
        n_a, n_b = (np.array([len(pair[side]) for pair in both], dtype=np.int64) for side in (0, 1))
        a, b = (np.fromiter((k for pair in both for k in pair[side]), dtype=np.int64) for side in (0, 1))
        a_end, b_end = np.cumsum(self._a_length[a]), np.cumsum(self._b_length[b])
        marks = np.zeros(int(a_end[-1]) + 1 if len(a) else 1, dtype=np.uint8)
        marks[a_end] += 1
        marks[b_end] += 2
        kind = marks[marks > 0]
        ends_a, ends_b, shared = (kind & 1).astype(bool), (kind & 2).astype(bool), kind == 3
        at_a, at_b = np.cumsum(ends_a) - ends_a, np.cumsum(ends_b) - ends_b
        text_of = np.repeat(np.arange(len(texts)), n_a)[at_a]
        counts = {
            "n_a": n_a, "n_b": n_b, "n_groups": np.bincount(text_of[shared], minlength=len(texts)),
            "n_links": np.bincount(text_of, minlength=len(texts)),
            "groups_sha256": self._digests(a, b, n_a + n_b, ends_a, ends_b, shared),
        }
        return counts, text_of, a[at_a] << 32 | b[at_b]

    def _digests(self, a, b, sizes, ends_a, ends_b, shared) -> list[str]:
        """SHA-256 of each text's groups, written as ``a,a|b;a|b,b``; an empty string for a text without tokens."""
        group = np.cumsum(shared) - shared
        group_a, group_b, n_groups = group[ends_a], group[ends_b], int(shared.sum())
        a_until = np.cumsum(np.bincount(group_a, minlength=n_groups))
        b_until = np.cumsum(np.bincount(group_b, minlength=n_groups))
        b_before = np.concatenate(([0], b_until))
        written = np.empty((len(a) + len(b), self._digits.shape[1] + 1), dtype=np.uint8)
        for ids, place, last, mark in (
            (a, np.arange(len(a)) + b_before[group_a], shared[ends_a], "|"), (b, np.arange(len(b)) + a_until[group_b], shared[ends_b], ";"),
        ):
            written[place, :-1] = self._digits[ids]
            written[place, -1] = np.where(last, ord(mark), ord(","))
        used = written != 0
        ends = np.concatenate(([0], np.cumsum(used.sum(axis=1))))[np.concatenate(([0], np.cumsum(sizes)))]
        text = written[used].tobytes()
        return [hashlib.sha256(text[s:e - 1]).hexdigest() if e > s else "" for s, e in zip(ends, ends[1:])]


@lru_cache(maxsize=2)
def _aligner(bpe: bytes, pieces: bytes) -> Aligner:
    return Aligner(bpe, pieces)


def together(texts: list[str | None]) -> Iterator[tuple[int, int]]:
    """Stretches of ``texts`` of about ``_TOGETHER`` characters, as start and end."""
    start = held = 0
    for k, text in enumerate(texts):
        held += len(text or "")
        if held >= _TOGETHER:
            yield start, k + 1
            start, held = k + 1, 0
    if start < len(texts):
        yield start, len(texts)


def pack(places: np.ndarray, size: int) -> bytes:
    """A compressed bitmap of ascending ``places`` under ``size``: their numbers, or a bit for every place if that is shorter."""
    if 16 * len(places) <= size:
        return b"n" + places.astype("<u2").tobytes()
    bits = np.zeros(size, dtype=bool)
    bits[places] = True
    return b"b" + np.packbits(bits).tobytes()


def unpack(bitmap: bytes) -> np.ndarray:
    """The ascending places that ``pack`` stored."""
    if bitmap[:1] == b"n":
        return np.frombuffer(bitmap, dtype="<u2", offset=1)
    return np.flatnonzero(np.unpackbits(np.frombuffer(bitmap, dtype=np.uint8, offset=1)))


def invert(text_of: np.ndarray, pairs: np.ndarray, size: int) -> Iterator[tuple[int, list[bytes]]]:
    """Each pair with its bitmaps: the k-th holds the texts whose number of links has the k-th binary digit set."""
    distinct, code = np.unique(pairs, return_inverse=True)
    found, times = np.unique(code * size + text_of, return_counts=True)
    starts = np.searchsorted(found, np.arange(len(distinct) + 1) * size)
    places = found % size
    for pair, start, end in zip(distinct.tolist(), starts.tolist(), starts[1:].tolist()):
        here, n = places[start:end], times[start:end]
        yield pair, [pack(here[n >> k & 1 > 0], size) for k in range(int(n.max()).bit_length())]


def align_corpus(docs: DataFrame, bpe_path: str, pieces_path: str) -> DataFrame:
    """The stored alignment of ``docs`` (``doc_id``, ``text``): rows of documents, and rows of the index.

    A document's row has ``block`` and ``place`` (its number there), ``doc_id``,
    ``n_a`` and ``n_b`` (tokens), ``n_groups``, ``n_links`` and ``groups_sha256``. A
    row of the index has ``block``, ``pair`` (both ids, the first in the upper half)
    and ``planes``, the bitmaps. The table lies in a new folder of shared storage.
    """
    with open(bpe_path, "rb") as bpe, open(pieces_path, "rb") as pieces:
        shared = docs.sparkSession.sparkContext.broadcast((bpe.read(), pieces.read()))

    def align(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        aligner, block = _aligner(*shared.value), TaskContext.get().partitionId() << 32
        owners, pairs, n_docs, n_links = [], [], 0, 0
        for batch in batches:
            ids, texts = batch["doc_id"].to_pylist(), batch["text"].to_pylist()
            for start, end in together(texts):
                if n_links > _BLOCK_LINKS or n_docs + end - start > _BLOCK_DOCS:
                    yield index(block, owners, pairs, n_docs)
                    owners, pairs, n_docs, n_links, block = [], [], 0, 0, block + 1
                counts, text_of, found = aligner.align(texts[start:end])
                yield rows(end - start, block, counts | {"doc_id": ids[start:end], "place": n_docs + np.arange(end - start)})
                owners.append(text_of + n_docs)
                pairs.append(found)
                n_docs, n_links = n_docs + end - start, n_links + len(found)
        if n_docs:
            yield index(block, owners, pairs, n_docs)

    def rows(size: int, block: int, columns: dict) -> pa.RecordBatch:
        known = columns | {"block": np.full(size, block)}
        return pa.RecordBatch.from_arrays([
            pa.array(known[f.name], f.type) if f.name in known else pa.nulls(size, f.type) for f in _ALIGNED
        ], schema=_ALIGNED)

    def index(block: int, owners: list, pairs: list, size: int) -> pa.RecordBatch:
        inverted = list(invert(np.concatenate(owners), np.concatenate(pairs), size))
        return rows(len(inverted), block, {"pair": [pair for pair, _ in inverted], "planes": [planes for _, planes in inverted]})

    path = run_folder(docs.sparkSession, "token-alignment")
    docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(align, from_arrow_schema(_ALIGNED)).write.parquet(path)
    return docs.sparkSession.read.parquet(path)


def pair_counts(aligned: DataFrame) -> DataFrame:
    """``pair``, ``n_docs`` (documents that link it) and ``n_links`` over the whole corpus, counted from the bitmaps."""

    @F.pandas_udf("n_docs long, n_links long")
    def counted(planes: pd.Series) -> pd.DataFrame:
        places = [[unpack(plane) for plane in pair] for pair in planes]
        n_docs = [len(np.unique(np.concatenate(pair))) if len(pair) > 1 else len(pair[0]) for pair in places]
        return pd.DataFrame({"n_docs": n_docs, "n_links": [sum(len(p) << k for k, p in enumerate(pair)) for pair in places]})

    counts = aligned.filter(F.col("pair").isNotNull()).select("pair", counted("planes").alias("n"))
    return counts.groupBy("pair").agg(F.sum("n.n_docs").alias("n_docs"), F.sum("n.n_links").alias("n_links"))


def alignment_scores(aligned: DataFrame, counts: DataFrame) -> DataFrame:
    """Per document how well its links are borne out by the corpus, from ``align_corpus`` and ``pair_counts``.

    Added to the document's row: ``n_best``, its links whose count is the highest
    of all pairs with the same second id, ties included, and ``count_sum``, the
    counts of its links added up. NULL and empty texts, and texts that either
    tokenizer changes, have no tokens: zeros and an empty digest. Repeated rows
    stay repeated, and a NULL ``doc_id`` stays NULL.
    """
    highest = F.max("n_links").over(Window.partitionBy(F.col("pair").bitwiseAND(F.lit((1 << 32) - 1))))
    known = counts.select("pair", "n_links", (F.col("n_links") == highest).cast("long").alias("best"))
    index = aligned.filter(F.col("pair").isNotNull()).select("block", "pair", "planes").join(known, "pair")

    def scores(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        block, totals = None, np.zeros((2, _BLOCK_DOCS), dtype=np.int64)

        def result() -> pd.DataFrame:
            place = np.flatnonzero(totals[0])
            return pd.DataFrame({"block": block, "place": place, "count_sum": totals[0, place], "n_best": totals[1, place]})

        for batch in batches:
            for own, planes, n_links, best in zip(batch["block"], batch["planes"], batch["n_links"], batch["best"]):
                if own != block:
                    if block is not None:
                        yield result()
                    block = own
                    totals[:] = 0
                for k, plane in enumerate(planes):
                    places = unpack(plane)
                    totals[0, places] += n_links << k
                    if best:
                        totals[1, places] += 1 << k
        if block is not None:
            yield result()

    by_block = index.select("block", "planes", "n_links", "best").repartition("block").sortWithinPartitions("block")
    scored = by_block.mapInPandas(scores, "block long, place long, count_sum long, n_best long")
    zero = F.lit(0).cast("long")
    return aligned.filter(F.col("pair").isNull()).join(scored, ["block", "place"], "left").select(
        "doc_id", "n_a", "n_b", "n_groups", "n_links", F.coalesce("n_best", zero).alias("n_best"),
        F.coalesce("count_sum", zero).alias("count_sum"), "groups_sha256",
    )
