"""Exact merge-type encoding by backtracking over longest matches.

A merge-type encoder joins neighbouring symbols again and again, best score first. Its result is the only one
in which every two neighbouring tokens are what merging their joint text gives. So tokens are taken from the
left, the longest match first; one that would have merged otherwise with the token before it gives way to a
shorter one, and a position where nothing fits is marked as failed and never tried again.
"""

from __future__ import annotations

import functools
import hashlib
import re
from collections.abc import Iterable, Iterator

import ahocorasick
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType, LongType, StringType, StructField, StructType

from trailsight.llm.columns import by_size, utf8_bytes

SPACE = "▁"


class MergeEncoder:
    """Token ids as the model's own encoder gives them, each word's found once.

    For merge-type models that keep white space, mark it with ``SPACE``, put one before each text, spell unknown characters in bytes, and have no
    piece in which a ``SPACE`` follows another character; others are refused.
    """

    def __init__(self, model: bytes, remember: int = 600_000):
        import sentencepiece

        self.model = sentencepiece.SentencePieceProcessor(model_proto=model)
        m = self.model
        normal = [i for i in range(m.get_piece_size()) if not (m.is_control(i) or m.is_unknown(i) or m.is_byte(i) or m.is_unused(i))]
        self.ids = {m.id_to_piece(i): i for i in normal}
        if m.normalize(" A  ﬁ ") != f"{SPACE * 2}A{SPACE * 2}ﬁ{SPACE}" or m.encode("\0") != [m.piece_to_id(SPACE), m.piece_to_id("<0x00>")]:
            raise ValueError("the model changes texts or has no pieces for bytes")
        if any(SPACE in p.lstrip(SPACE) for p in self.ids):
            raise ValueError("the model has pieces that cross words")
        self.scores = {p: m.get_score(i) for p, i in self.ids.items()}
        self.bytes = [m.piece_to_id(f"<0x{b:02X}>") for b in range(256)]
        self.matches = ahocorasick.Automaton()
        for piece in self.ids:
            self.matches.add_word(piece, piece)
        self.matches.make_automaton()
        #: the next shorter piece that a piece starts with
        self.shorter = {p: next((p[:n] for n in range(len(p) - 1, 0, -1) if p[:n] in self.ids), "") for p in self.ids}
        self.longest = max(map(len, self.ids))
        self.fits = functools.lru_cache(maxsize=1_000_000)(self._fits)
        self.known: dict[str, tuple[tuple[int, ...], str]] = {}
        self.remember = remember

    def merge(self, text: str) -> list[str]:
        """The symbols left when neighbours are joined, best score and then leftmost first."""
        symbols = list(text)
        while True:
            joined = [(-self.scores[a + b], i) for i, (a, b) in enumerate(zip(symbols, symbols[1:])) if a + b in self.scores]
            if not joined:
                return symbols
            _, i = min(joined)
            symbols[i : i + 2] = [symbols[i] + symbols[i + 1]]

    def _fits(self, before: str, token: str) -> bool:
        return self.merge(before + token) == ([before, token] if before else [token])

    def _longest(self, word: str, at: int) -> str:
        """The longest piece that starts here; an unknown character stands alone."""
        last, piece = next(self.matches.iter_long(word[at : at + self.longest]), (-1, ""))
        return piece if last == len(piece) - 1 and piece else word[at : at + 1]

    def tokens(self, word: str) -> list[str]:
        """The pieces and unknown characters of one word."""
        failed = bytearray(len(word) // 8 + 1)
        taken: list[str] = []
        before, at, token = "", 0, self._longest(word, 0)
        while at < len(word):
            end = at + len(token)
            if token and not failed[end >> 3] >> (end & 7) & 1 and self.fits(before, token):
                taken.append(token)
                before, at, token = token, end, self._longest(word, end)
            elif token:
                token = self.shorter.get(token, "")
            else:
                failed[at >> 3] |= 1 << (at & 7)
                token = taken.pop()
                at -= len(token)
                before, token = taken[-1] if taken else "", self.shorter.get(token, "")
        return taken

    def _learn(self, word: str) -> tuple[tuple[int, ...], str]:
        ids: list[int] = []
        for t in self.tokens(word):
            ids.extend([self.ids[t]] if t in self.ids else [self.bytes[b] for b in t.encode()])
        return tuple(ids), ",".join(map(str, ids))

    WORDS = re.compile(f"{SPACE}*[^{SPACE}]+|{SPACE}+")

    def encode(self, text: str) -> tuple[list[int], str]:
        """The ids of a text, and the same as decimal numbers with commas."""
        words = self.WORDS.findall(SPACE + text.replace(" ", SPACE)) if text else []
        if len(self.known) > self.remember:
            self.known.clear()
        for w in set(words).difference(self.known):
            self.known[w] = self._learn(w)
        found = [self.known[w] for w in words]
        return [i for ids, _ in found for i in ids], ",".join([s for _, s in found])


@functools.lru_cache(maxsize=1)
def merge_encoder(model: bytes) -> MergeEncoder:
    """The encoder of this worker process, with the words of the tasks before."""
    return MergeEncoder(model)


def _encode(model, digests: bool):
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = merge_encoder(model.value)
        for batch in batches:
            for rows in by_size(batch, "text", 1_000_000):
                encoded = [encoder.encode(t.decode()) for t in utf8_bytes(rows.column("text"))]
                decoded = encoder.model.decode([ids for ids, _ in encoded], num_threads=1)
                counts = pa.array([len(ids) for ids, _ in encoded], pa.int64())
                if digests:
                    ids = pa.array([hashlib.sha256(s.encode()).hexdigest() for _, s in encoded])
                    texts = pa.array([hashlib.sha256(t.encode()).hexdigest() for t in decoded])
                else:
                    ids, texts = pa.array([ids for ids, _ in encoded], pa.list_(pa.int32())), pa.array(decoded, pa.string())
                yield pa.RecordBatch.from_arrays([rows.column("id"), counts, ids, texts], names=["id", "n_tokens", "ids", "decoded"])

    return run


def encode_documents(docs: DataFrame, model_file: str, id_col: str = "doc_id", text_col: str = "text", digests: bool = False) -> DataFrame:
    """Each text's token ids and the text that these decode to: ``id_col``, n_tokens, ids, decoded.

    With ``digests``, the last two are SHA-256 digests instead: of the ids as decimal numbers joined by commas, and of the decoded text. A null or empty text
    has no tokens. Each row stands alone, so repeated rows give repeated results, and an empty table gives none.
    """
    with open(model_file, "rb") as f:
        model = docs.sparkSession.sparkContext.broadcast(f.read())
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    text_type = StringType()
    schema = StructType([
        texts.schema["id"], StructField("n_tokens", LongType()),
        StructField("ids", text_type if digests else ArrayType(IntegerType())), StructField("decoded", text_type),
    ])
    return texts.mapInArrow(_encode(model, digests), schema).withColumnRenamed("id", id_col)
