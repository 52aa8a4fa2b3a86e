"""Token counts under a word-piece vocabulary, without building the pieces.

Greedy longest-match tokenization takes the longest vocabulary piece at each point of a word. The automaton
here finds the number of pieces in one pass over the word: a trie of the vocabulary whose nodes have a
failure link, the node that holds what is left after the longest pieces have been taken off the front, and
the number of pieces taken off on the way.
"""

from __future__ import annotations

from collections import deque
from collections.abc import Iterable

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf
from pyspark.sql.types import LongType


class LongestMatch:
    """Counts greedy longest-match pieces; ``pieces`` start a word, ``inner`` continue it."""

    ROOT, INNER = 0, 1

    def __init__(self, pieces: Iterable[str], inner: Iterable[str]):
        self.next: list[dict[str, int]] = [{}, {}]
        ends = [False, False]
        for root, words in ((self.ROOT, pieces), (self.INNER, inner)):
            for word in words:
                node = root
                for c in word:
                    if c not in self.next[node]:
                        self.next[node][c] = len(self.next)
                        self.next.append({})
                        ends.append(False)
                    node = self.next[node][c]
                ends[node] = ends[node] or node > 1
        # link: where the rest of a node's string is after taking pieces off, or -1; popped: how many
        self.link, self.popped = [-1] * len(self.next), [0] * len(self.next)
        queue = deque((child, c, root) for root in (self.ROOT, self.INNER) for c, child in self.next[root].items())
        while queue:
            node, c, parent = queue.popleft()
            if ends[node]:
                self.link[node], self.popped[node] = self.INNER, 1
            else:
                at, taken = self.link[parent], self.popped[parent]
                while at >= 0 and c not in self.next[at]:
                    taken += self.popped[at]
                    at = self.link[at]
                if at >= 0:
                    self.link[node], self.popped[node] = self.next[at][c], taken
            queue.extend((child, d, node) for d, child in self.next[node].items())

    def count(self, word: str) -> int:
        """Pieces of one word; 1, for an unknown word, if the vocabulary can't cover it."""
        node, n = self.ROOT, 0
        for c in word:
            while c not in self.next[node]:
                n += self.popped[node]
                node = self.link[node]
                if node < 0:
                    return 1
            node = self.next[node][c]
        while node != self.INNER:
            if node <= 0:
                return int(bool(word))
            n += self.popped[node]
            node = self.link[node]
        return n


def read_pieces(path: str, start: str = "▁") -> tuple[list[str], list[str]]:
    """Pieces that start and that continue a word, from a sentencepiece model that marks word starts."""
    import sentencepiece

    model = sentencepiece.SentencePieceProcessor(model_file=path)
    normal = [model.id_to_piece(i) for i in range(model.get_piece_size())
              if not (model.is_control(i) or model.is_unknown(i) or model.is_byte(i) or model.is_unused(i))]
    return [p for p in normal if p.startswith(start)], [p for p in normal if not p.startswith(start)]


def token_count(
    text: str | Column, pieces: list[str], inner: list[str], start: str = "▁", remember: int = 500_000
) -> Column:
    """Number of word pieces of each text; words are split at ASCII white space, and a null text has none.

    ``start`` is put before each word, as it is in the pieces that start one.
    Up to ``remember`` words keep their count within a task; beyond that the memory starts afresh. The
    vocabulary travels with the job, so its size is what bounds it.
    """
    built: list[LongestMatch] = []
    known: dict[bytes, int] = {}

    @arrow_udf(LongType())
    def count(texts: pa.Array) -> pa.Array:
        if not built:
            built.append(LongestMatch(pieces, inner))
        totals = []
        for data in texts.cast(pa.binary()).to_pylist():
            words = (data or b"").split()
            if len(known) > remember:
                known.clear()
            for w in set(words).difference(known):
                known[w] = built[0].count(start + w.decode())
            totals.append(sum(map(known.__getitem__, words)))
        return pa.array(totals, pa.int64())

    return count(text)
