"""Alignment of two tokenizers against a plain search of overlapping byte ranges. All texts are made up for the test."""

from __future__ import annotations

import hashlib
import os
from collections import Counter, defaultdict

import numpy as np
import pytest
import sentencepiece
from tokenizers import Tokenizer

from logsieve.llm import token_alignment

TEXTS = [
    "The unbelievable indexers reindexed 12345 things, didn't they?", "naïve café — 東京 🙂 <|endoftext|> </s>", "  two  spaces\n\tand lines \n\n",
    "", None, " ", "a", "x" * 3000, " " * 50, "odd ▁ mark", "tail ", "reindexed " * 400, "Straße\r\nzwölf", "a",
]


@pytest.fixture(scope="module")
def files():
    folder = os.environ["TOKENIZER_DIR"]
    return os.path.join(folder, "byte_bpe_50k.json"), os.path.join(folder, "piece_bpe_32k.model")


def by_hand(texts, files):
    """Rows as of ``alignment_scores``, from all overlapping pairs of token ranges."""
    first, second = Tokenizer.from_file(files[0]), sentencepiece.SentencePieceProcessor(model_file=files[1])
    first.encode_special_tokens = True
    with open(files[0], "rb") as a, open(files[1], "rb") as b:
        known = token_alignment.Aligner(a.read(), b.read())
    found, counts = [], Counter()
    for text in texts:
        a = first.encode(" " + text, add_special_tokens=False).ids if text else []
        b = second.encode(text) if text else []
        joined = [b"".join(table[k] for k in ids) for ids, table in ((a, known.a_bytes), (b, known.b_bytes))]
        if not text or any(j != f" {text}".encode() for j in joined):
            found.append(([], [], [], []))
            continue
        ends = [np.cumsum([len(table[k]) for k in ids]).tolist() for ids, table in ((a, known.a_bytes), (b, known.b_bytes))]
        starts = [[0, *e[:-1]] for e in ends]
        links = [
            (x, y) for x, xs, xe in zip(a, starts[0], ends[0]) for y, ys, ye in zip(b, starts[1], ends[1]) if xs < ye and ys < xe
        ]
        counts.update(links)
        groups, at = [], 0
        for cut in sorted(set(ends[0]) & set(ends[1])):
            inside = [[k for k, e in zip(ids, side) if at < e <= cut] for ids, side in ((a, ends[0]), (b, ends[1]))]
            groups.append("|".join(",".join(map(str, ids)) for ids in inside))
            at = cut
        found.append((a, b, groups, links))
    best = defaultdict(int)
    for (_, y), n in counts.items():
        best[y] = max(best[y], n)
    return [
        (len(a), len(b), len(g), len(ln), sum(counts[p] == best[p[1]] for p in ln), sum(counts[p] for p in ln),
         hashlib.sha256(";".join(g).encode()).hexdigest() if g else "")
        for a, b, g, ln in found
    ], counts


def test_alignment_matches_overlapping_ranges(spark, files, monkeypatch):
    rows = [(k, text, "clash") for k, text in enumerate(TEXTS)]
    docs = spark.createDataFrame([*rows, (None, "reindexed", "x"), (0, TEXTS[0], "x")], "doc_id long, text string, pair string").repartition(3)
    aligned = token_alignment.align_corpus(docs, *files)
    counts = token_alignment.pair_counts(aligned)
    expected, links = by_hand([*TEXTS, "reindexed", TEXTS[0]], files)
    assert {(r.pair >> 32, r.pair & 0xFFFFFFFF): r.n_links for r in counts.collect()} == dict(links)
    found = [tuple(r) for r in token_alignment.alignment_scores(aligned, counts).collect()]
    assert Counter(found) == Counter((k, *e) for k, e in zip([*range(len(TEXTS)), None, 0], expected))


def test_documents_of_a_pair_are_counted_once(spark, files):
    docs = spark.createDataFrame([(k, "again " * (k + 1)) for k in range(40)], "doc_id long, text string").repartition(4)
    aligned = token_alignment.align_corpus(docs, *files)
    most = token_alignment.pair_counts(aligned).orderBy("n_links", ascending=False).first()
    assert most.n_docs == 40 and most.n_links == sum(range(1, 41))


def test_empty_table(spark, files):
    aligned = token_alignment.align_corpus(spark.createDataFrame([], "doc_id long, text string"), *files)
    assert token_alignment.alignment_scores(aligned, token_alignment.pair_counts(aligned)).collect() == []


def test_bitmaps_keep_their_places():
    for places in ([], [0], [3, 9, 4999], list(range(5000))):
        packed = token_alignment.pack(np.array(places, dtype=np.int64), 5000)
        assert token_alignment.unpack(packed).tolist() == places and len(packed) <= 626


@pytest.mark.parametrize("text", [" " * 1_500_000, "\n" * 1_500_000, "a" * 1_500_000, "ab " * 500_000])
def test_very_long_texts(files, text):
    with open(files[0], "rb") as a, open(files[1], "rb") as b:
        rows, _, pairs = token_alignment.Aligner(a.read(), b.read()).align([text])
    assert len(pairs) == rows["n_links"][0] > 0
