"""Token counts by greedy longest match, in time linear in the text.

The vocabulary is a trie over bytes. Where a word can't go on from a node, its
failure link leads to the node for what is left after the longest pieces are
cut off, and the number of pieces cut is stored with the link. A word's length
in pieces is therefore the sum of a few numbers; no piece is ever built.
"""

from __future__ import annotations

import base64
from collections import deque
from collections.abc import Iterable, Iterator
from functools import lru_cache

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_NOWHERE = -1


def read_vocabulary(path: str) -> list[bytes]:
    """The pieces of a rank file: one piece in base 64 and its rank on each line."""
    with open(path, "rb") as file:
        return [base64.b64decode(line.split()[0]) for line in file if line.strip()]


class PieceCounter:
    """Counts the pieces of words by greedy longest match against ``vocabulary``."""

    def __init__(self, vocabulary: Iterable[bytes]):
        self.next: dict[int, int] = {}
        final, came = [False], [(0, 0)]
        for piece in vocabulary:
            node = 0
            for byte in piece:
                step = node << 8 | byte
                if step not in self.next:
                    self.next[step] = len(final)
                    final.append(False)
                    came.append((node, byte))
                node = self.next[step]
            final[node] = node > 0
        self.fail, self.popped = [_NOWHERE] * len(final), [0] * len(final)
        children: dict[int, list[int]] = {}
        for node in range(1, len(final)):
            children.setdefault(came[node][0], []).append(node)
        waiting = deque(children.get(0, ()))
        while waiting:
            node = waiting.popleft()
            waiting.extend(children.get(node, ()))
            if final[node]:
                self.fail[node], self.popped[node] = 0, 1
                continue
            parent, byte = came[node]
            at, popped = self.fail[parent], self.popped[parent]
            while at != _NOWHERE and at << 8 | byte not in self.next:
                popped += self.popped[at]
                at = self.fail[at]
            if at != _NOWHERE:
                self.fail[node], self.popped[node] = self.next[at << 8 | byte], popped

    def count(self, word: bytes) -> int:
        """The number of pieces; 1, an unknown piece, if the vocabulary can't spell the word, and 0 for no bytes."""
        node, pieces = 0, 0
        for byte in word:
            while (step := self.next.get(node << 8 | byte)) is None:
                pieces += self.popped[node]
                node = self.fail[node]
                if node == _NOWHERE:
                    return 1
            node = step
        while node:
            pieces += self.popped[node]
            node = self.fail[node]
            if node == _NOWHERE:
                return 1
        return pieces


def token_counts(docs: DataFrame, vocabulary: list[bytes]) -> DataFrame:
    """``doc_id``, ``n_words`` and ``n_tokens`` of each whole text of ``docs``.

    Words are split at white space and counted with a space before them, as
    vocabularies of pieces with a leading space expect. A NULL or blank text has
    neither words nor tokens. Counts of recent words are remembered per task.
    """
    shared = docs.sparkSession.sparkContext.broadcast(PieceCounter(vocabulary))

    @F.pandas_udf("n_words long, n_tokens long")
    def of(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        pieces = shared.value.count
        count = lru_cache(maxsize=200_000)(lambda word: pieces(b" " + word))
        for texts in batches:
            split = ((t or b"").split() for t in texts)
            yield pd.DataFrame([(len(w), sum(map(count, w))) for w in split], columns=["n_words", "n_tokens"], dtype="int64")

    return docs.select("doc_id", of(F.col("text").cast("binary")).alias("c")).select("doc_id", "c.*")
