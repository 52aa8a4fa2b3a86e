"""Packing of documents into training sequences by concatenation and cutting.

All documents' tokens form one long row that is cut every ``length`` tokens, so only the last sequence has
padding. Where a document lies in that row takes two passes: each partition counts its tokens, then running
sums over the partitions' totals give each one its place. A document that crosses a cut gives one piece on
either side.
"""

from __future__ import annotations

import functools
import os
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, IntegerType, LongType, StructField, StructType

from trailsight.llm.columns import utf8_bytes
from trailsight.session import cut_lineage

TOKENIZER = "word_bpe_49k.json"


class WordTokenizer:
    """Token ids of whole texts, each word's looked up once.

    For tokenizers that drop white space, so that a text's ids are those of its words.
    """

    BETWEEN = "\x01"  # has a token of its own, which no text without it gets

    def __init__(self, vocabulary: str, remember: int = 300_000):
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_str(vocabulary)
        self.known: dict[bytes, bytes] = {}
        self.remember = remember
        (self.between,) = self._ids(self.BETWEEN)

    def _ids(self, text: str) -> list[int]:
        return self.tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids

    def _learn(self, words: list[bytes]) -> None:
        """Look up many words in one call, with a mark between them."""
        marked = [w for w in words if self.BETWEEN.encode() in w]
        plain = [w for w in words if self.BETWEEN.encode() not in w]
        self.known.update((w, np.array(self._ids(w.decode()), "<u4").tobytes()) for w in marked)
        if plain:
            ids = np.array(self._ids(f" {self.BETWEEN} ".join(w.decode() for w in plain)), "<u4")
            cuts = (np.flatnonzero(ids == self.between) * 4).tolist()
            raw = ids.tobytes()
            self.known.update((w, raw[a:b]) for w, a, b in zip(plain, [0, *(c + 4 for c in cuts)], [*cuts, len(raw)], strict=True))

    def encode(self, texts: list[bytes]) -> list[bytes]:
        """The ids of each text as little-endian unsigned 32-bit numbers."""
        if len(self.known) > self.remember:
            self.known.clear()
        words = [t.split() for t in texts]
        self._learn(list(set().union(*words).difference(self.known)))
        return [b"".join(map(self.known.__getitem__, w)) for w in words]


@functools.lru_cache(maxsize=1)
def word_tokenizer(vocabulary: str) -> WordTokenizer:
    """The tokenizer of this worker process, with the words of the tasks before."""
    return WordTokenizer(vocabulary)


def _encode(vocabulary, end_id: int):
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs a task for each core already
        tokenizer, end = word_tokenizer(vocabulary.value), np.array([end_id], "<u4").tobytes()
        part, before = TaskContext.get().partitionId(), 0
        for batch in batches:
            for first in range(0, batch.num_rows, 200):
                rows = batch.slice(first, 200)
                ids = [x + end for x in tokenizer.encode(list(utf8_bytes(rows.column("text"))))]
                counts = np.array([len(x) // 4 for x in ids], np.int64)
                starts = before + np.cumsum(counts) - counts
                before += int(counts.sum())
                yield pa.RecordBatch.from_arrays(
                    [rows.column("id"), pa.array([part] * len(ids), pa.int32()), pa.array(starts), pa.array(counts), pa.array(ids, pa.binary())],
                    names=["id", "part", "before", "tokens", "ids"],
                )

    return run


def pack_documents(
    docs: DataFrame, tokenizer_file: str, id_col: str = "doc_id", text_col: str = "text", length: int = 2048, end_id: int = 1,
) -> DataFrame:
    """The pieces of all sequences: ``id_col``, start, length, ids (binary), doc_tokens, sequence_id, offset.

    ``ids`` holds a piece's token ids as little-endian unsigned 32-bit numbers; ``start`` counts the
    document's ids before it, ``offset`` those of the sequence. Each document ends with ``end_id``, so a null
    or empty text has one token. Each row is a document of its own, and an empty table gives no pieces.
    """
    spark = docs.sparkSession
    with open(tokenizer_file, encoding="utf-8") as f:
        vocabulary = spark.sparkContext.broadcast(f.read())
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    schema = StructType([
        texts.schema["id"], StructField("part", IntegerType()), StructField("before", LongType()),
        StructField("tokens", LongType()), StructField("ids", BinaryType()),
    ])
    # written once, so that a partition's order can't change between the two passes
    encoded = cut_lineage(texts.mapInArrow(_encode(vocabulary, end_id), schema), "token-ids")
    totals = encoded.groupBy("part").agg(F.sum("tokens").alias("total"))  # a row for each partition
    places = totals.select("part", (F.sum("total").over(Window.orderBy("part")) - F.col("total")).alias("base"))

    begin, cut = F.col("base") + F.col("before"), F.lit(length).cast("long")
    # broadcast, as it has a row for each partition of the documents, so that the ids stay where they are
    pieces = encoded.join(F.broadcast(places), "part").withColumn("begin", begin).select(
        "*", F.explode(F.sequence(F.floor(F.col("begin") / cut), F.floor((F.col("begin") + F.col("tokens") - 1) / cut))).alias("sequence_id")
    )
    start = F.greatest(F.col("sequence_id") * cut - F.col("begin"), F.lit(0))
    end = F.least((F.col("sequence_id") + 1) * cut - F.col("begin"), F.col("tokens"))
    return pieces.withColumns({"start": start, "length": end - start}).select(
        F.col("id").alias(id_col), "start", "length",
        F.substr("ids", (F.col("start") * 4 + 1).cast("int"), (F.col("length") * 4).cast("int")).alias("ids"),
        F.col("tokens").alias("doc_tokens"), "sequence_id", (F.col("begin") + F.col("start") - F.col("sequence_id") * cut).alias("offset"),
    )
