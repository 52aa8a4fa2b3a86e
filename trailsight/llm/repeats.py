"""Removal of long byte strings that occur more than once in a corpus.

A byte is removed if a string of ``min_bytes`` bytes covering it also starts anywhere else, in
another document or in the same one. The search is an enhanced suffix array, cut into parts that
Spark can distribute:

1. Every window of ``min_bytes`` bytes has an anchor, the position of the smallest 8-byte hash near
   its start. Equal windows have equal anchors, so consecutive windows with one anchor form a
   *block*, and only blocks with the same bytes after their anchors (their *core*) can share a window.
2. Blocks whose core occurs once are dropped. Equal blocks are counted, not gathered.
3. The different blocks of one core are suffixes of one part of the suffix array. They are sorted,
   and a stack scan over the common-prefix lengths visits each prefix interval; comparing the
   extensions to the left gives each occurrence its longest repeat, not only that with its neighbour.
4. Cores with more than ``max_variants`` different blocks, such as a passage that very many documents
   share, are cut into their single windows, which are counted.
"""

from __future__ import annotations

import itertools
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf
from pyspark.sql.types import BinaryType, LongType, StructField, StructType

from trailsight.llm.columns import content_key, utf8_bytes
from trailsight.session import cut_lineage

GRAM = 8


def anchor_reach(min_bytes: int) -> int:
    """How many window starts share the choice of one anchor: a power of two that leaves a core."""
    if min_bytes < 2 * GRAM:
        raise ValueError(f"min_bytes must be at least {2 * GRAM}")
    return 1 << (int(min_bytes / 1.5).bit_length() - 1)


def anchored_blocks(data: bytes, min_bytes: int) -> Iterator[tuple[int, int, int]]:
    """(anchor, first window start, number of windows) of each run of windows with one anchor."""
    windows = len(data) - min_bytes + 1
    if windows < 1:
        return
    grams = np.lib.stride_tricks.sliding_window_view(np.frombuffer(data, np.uint8), GRAM)
    h = np.ascontiguousarray(grams).view(np.uint64).ravel() * np.uint64(0x9E3779B97F4A7C15)
    h ^= h >> np.uint64(29)
    h *= np.uint64(0xBF58476D1CE4E5B9)
    # hash in the high half, position in the low half: the minimum names the leftmost smallest gram
    least = (h & np.uint64(0xFFFFFFFF00000000)) | np.arange(len(h), dtype=np.uint64)
    step = 1
    while step < anchor_reach(min_bytes):
        least = np.minimum(least[:-step], least[step:])
        step *= 2
    anchors = (least[:windows] & np.uint64(0xFFFFFFFF)).astype(np.int64)
    first = np.flatnonzero(np.r_[True, anchors[1:] != anchors[:-1]])
    yield from zip(anchors[first].tolist(), first.tolist(), np.diff(np.r_[first, windows]).tolist())


def common_prefix(a: bytes, b: bytes) -> int:
    n = min(len(a), len(b))
    differ = int.from_bytes(a[:n], "big") ^ int.from_bytes(b[:n], "big")
    return n - (differ.bit_length() + 7) // 8


def longest_repeats(members: list[tuple[bytes, bytes]], min_bytes: int) -> list[list[tuple[int, int]]]:
    """Of strings aligned at an anchor, the stretches that each shares with any other.

    ``members`` are (bytes before the anchor, bytes from the anchor on), all different. The result has,
    for each, (bytes before, bytes after) of its repeats of at least ``min_bytes`` bytes.
    """
    found: list[list[tuple[int, int]]] = [[] for _ in members]
    order = sorted(range(len(members)), key=lambda i: members[i][1])
    backwards = [before[::-1] for before, _ in members]
    longest_left = max(map(len, backwards))

    def visit(depth: int, low: int, high: int) -> None:
        """All of order[low..high] share ``depth`` bytes to the right: how far do they agree to the left?"""
        if depth + longest_left < min_bytes:
            return
        inside = sorted(order[low : high + 1], key=backwards.__getitem__)
        for a, b in itertools.pairwise(inside):
            left = common_prefix(backwards[a], backwards[b])
            if left + depth >= min_bytes:
                found[a].append((left, depth))
                found[b].append((left, depth))

    stack: list[tuple[int, int]] = []  # (common-prefix length, first index) of the open intervals
    for i in range(1, len(order) + 1):
        depth = common_prefix(members[order[i - 1]][1], members[order[i]][1]) if i < len(order) else 0
        low = i - 1
        while stack and stack[-1][0] > depth:
            closed, low = stack.pop()
            visit(closed, low, i - 1)
        if depth and (not stack or stack[-1][0] < depth):
            stack.append((depth, low))
    return found


def _block_rows(min_bytes: int):
    core = min_bytes - anchor_reach(min_bytes) + 1

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows, keys = [], []
            for i, data in enumerate(utf8_bytes(batch.column("text"))):
                for anchor, start, n in anchored_blocks(data, min_bytes):
                    keys.append(i)
                    rows.append((
                        xxhash.xxh3_64_intdigest(data[anchor : anchor + core]),
                        xxhash.xxh3_64_intdigest(data[start : start + n - 1 + min_bytes]),
                        anchor, start, n,
                    ))
            if rows:
                core_key, block_key, anchor, start, n = zip(*rows)
                yield pa.RecordBatch.from_arrays(
                    [
                        batch.column("doc").take(pa.array(keys)),
                        pa.array(np.array(core_key, np.uint64).view(np.int64)),
                        pa.array(np.array(block_key, np.uint64).view(np.int64)),
                        *(pa.array(x, pa.int32()) for x in (anchor, start, n)),
                    ],
                    names=["doc", "core", "block", "anchor", "start", "windows"],
                )

    return run


def _block_texts(min_bytes: int):
    """Cuts the wanted blocks out of their texts; those of crowded cores window by window, as hashes."""
    names = ["doc", "core", "copies", "anchor", "start", "before", "after"]

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            docs, wanted = batch.column("doc"), batch.column("wanted").to_pylist()
            rows: list[tuple] = []
            keys: list[int] = []
            size = 0
            for i, data in enumerate(utf8_bytes(batch.column("text"))):
                for w in wanted[i]:
                    anchor, start = w["anchor"], w["start"]
                    if w["crowded"]:
                        for s in range(start, start + w["windows"]):
                            h = xxhash.xxh3_64_intdigest(data[s : s + min_bytes])
                            rows.append((h - (h >> 63 << 64), w["copies"], None, s, None, None))
                            keys.append(i)
                    else:
                        end = start + w["windows"] - 1 + min_bytes
                        rows.append((w["core"], w["copies"], anchor, start, data[start:anchor], data[anchor:end]))
                        size += end - start
                        keys.append(i)
                if rows and (size > 16e6 or len(rows) > 200_000 or i == len(wanted) - 1):
                    yield _batch(docs, keys, rows)
                    rows, keys, size = [], [], 0
            if rows:
                yield _batch(docs, keys, rows)

    def _batch(docs: pa.Array, keys: list[int], rows: list[tuple]) -> pa.RecordBatch:
        kinds = (pa.int64(), pa.int64(), pa.int32(), pa.int32(), pa.binary(), pa.binary())
        return pa.RecordBatch.from_arrays(
            [docs.take(pa.array(keys)), *(pa.array(x, k) for x, k in zip(zip(*rows), kinds))], names=names
        )

    return run


def _compare(min_bytes: int):
    """Repeats of the blocks that occur once; each core's blocks follow one another."""

    def members(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple]:
        for batch in batches:
            yield from zip(*(batch.column(c).to_pylist() for c in ("core", "doc", "copies", "anchor", "before", "after")))

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        docs, spans = [], []
        for _, group in itertools.groupby(members(batches), key=lambda x: x[0]):
            group = list(group)
            for (_, doc, copies, anchor, _, _), repeats in zip(group, longest_repeats([x[4:] for x in group], min_bytes)):
                if copies == 1:
                    for before, after in repeats:
                        docs.append(doc)
                        spans.append((anchor - before) << 32 | (before + after))
            if len(docs) > 100_000:
                yield _spans(docs, spans)
                docs, spans = [], []
        yield _spans(docs, spans)

    def _spans(docs: list, spans: list[int]) -> pa.RecordBatch:
        key = pa.struct([("a", pa.int64()), ("b", pa.int32())])
        return pa.RecordBatch.from_arrays([pa.array(docs, key), pa.array(spans, pa.int64())], names=["doc", "span"])

    return run


def _span(start: str | Column, length: Column) -> Column:
    """A stretch of a text as one number: start in the high half, length in the low half."""
    return F.shiftleft(F.col(start) if isinstance(start, str) else start, 32).bitwiseOR(length.cast("long")).alias("span")


def repeated_spans(texts: DataFrame, min_bytes: int = 400, max_variants: int = 512) -> DataFrame:
    """The repeated stretches of ``texts`` (doc, text), as (doc, span); stretches of one text may overlap."""
    blocks = cut_lineage(
        texts.mapInArrow(
            _block_rows(min_bytes),
            "doc struct<a:bigint,b:int>, core bigint, block bigint, anchor int, start int, windows int",
        ),
        "repeat-blocks",
    )
    cores = blocks.groupBy("core").agg(F.count("*").alias("n"), F.min("block").alias("low"), F.max("block").alias("high"))
    # written first, so that the join deals out both sides itself and can split a core that is very frequent
    shared = blocks.join(cut_lineage(cores.where("n > 1").drop("n"), "repeat-cores"), "core")
    whole = _span(F.col("start").cast("long"), F.col("windows") + F.lit(min_bytes - 1))
    alike = shared.where("low = high").select("doc", whole)

    mixed = cut_lineage(shared.where("low != high").drop("low", "high"), "repeat-variants")
    variants = mixed.groupBy("core", "block").agg(
        F.count("*").alias("copies"), F.min(F.struct("doc", "anchor", "start", "windows")).alias("at")
    )
    copied = mixed.join(variants.where("copies > 1").select("core", "block"), ["core", "block"]).select("doc", whole)
    crowds = variants.groupBy("core").agg((F.count("*") > max_variants).alias("crowded"))
    wanted = (
        variants.join(crowds, "core")
        .select("at.doc", F.struct("core", "copies", "crowded", "at.anchor", "at.start", "at.windows").alias("w"))
        .groupBy("doc").agg(F.collect_list("w").alias("wanted"))  # no more than the blocks of one text
    )
    cut = cut_lineage(
        texts.join(wanted, "doc").mapInArrow(
            _block_texts(min_bytes),
            "doc struct<a:bigint,b:int>, core bigint, copies bigint, anchor int, start int, before binary, after binary",
        ),
        "repeat-texts",
    )
    compared = (
        cut.where("anchor is not null")
        .repartition("core").sortWithinPartitions("core")
        .mapInArrow(_compare(min_bytes), "doc struct<a:bigint,b:int>, span bigint")
    )
    windows = cut.where("anchor is null")
    again = windows.groupBy("core").agg(F.sum("copies").alias("n")).where("n > 1").select("core")
    crowded = windows.where("copies = 1").join(again, "core").select("doc", _span(F.col("start").cast("long"), F.lit(min_bytes)))
    return alike.unionByName(copied).unionByName(compared).unionByName(crowded)


@arrow_udf(StructType([StructField("kept", BinaryType()), StructField("spans", LongType())]))
def without_spans(texts: pa.Array, spans: pa.Array) -> pa.Array:
    """The bytes of each text outside its spans, and the number of stretches that the spans merge into."""
    kept, runs = [], []
    for data, own in zip(utf8_bytes(texts), spans.to_pylist()):
        parts, at, n, end = [], 0, 0, -1
        for span in sorted(own or ()):
            start, length = span >> 32, span & 0xFFFFFFFF
            if start > end:
                n += 1
                parts.append(data[at:start])
            end = max(end, start + length)
            at = end
        parts.append(data[at:])
        kept.append(b"".join(parts))
        runs.append(n)
    return pa.StructArray.from_arrays([pa.array(kept, pa.binary()), pa.array(runs, pa.int64())], ["kept", "spans"])


def remove_repeats(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", min_bytes: int = 400) -> DataFrame:
    """Each document's bytes without what repeats: ``id_col``, n_bytes, n_spans, kept (binary).

    Every row of ``docs`` gives one row. A null text is empty. Rows with equal ids and texts are copies of
    each other and lose all that is long enough; equal ids with different texts stay apart. An empty
    table gives an empty table, and other columns are ignored.
    """
    keyed = docs.select(F.col(id_col).alias("id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    keyed = keyed.select("id", "text", content_key("id", "text").alias("doc"))
    spans = repeated_spans(keyed.select("doc", "text"), min_bytes).groupBy("doc").agg(F.collect_set("span").alias("spans"))
    return (
        keyed.join(spans, "doc", "left")
        .select("id", F.octet_length("text").cast("long").alias("n_bytes"), without_spans("text", "spans").alias("rest"))
        .select(F.col("id").alias(id_col), "n_bytes", F.col("rest.spans").alias("n_spans"), F.col("rest.kept").alias("kept"))
    )
