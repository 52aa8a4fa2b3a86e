"""Phrases whose words occur together more often than chance, counted in suffix trees of bounded depth.

Every word of the corpus starts a suffix that ends after ``longest`` words or with its piece of text. Sorted
suffixes are split into ranges of prefixes, each small enough for one task; a task builds the tree of its range
alone, and the leaves below a node add up to the occurrences of the node's phrase. Only the nodes along a range's
first and last suffix can go on in another range, so their totals are added up afterwards.

A phrase is only as frequent as its rarest pair of neighbouring words. Pairs are therefore counted first, in a
table of fixed size that can only overstate them, and suffixes end where a pair is too rare.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from trailsight.llm.columns import by_size, utf8_bytes
from trailsight.session import cut_lineage

#: Ends a piece of text; no UTF-8 text has this byte.
BREAK = b"\xff"
FOLD = bytes.maketrans(b"ABCDEFGHIJKLMNOPQRSTUVWXYZ.,;:!?\n\v\f\r", b"abcdefghijklmnopqrstuvwxyz" + BREAK * 10)
CHUNK_BYTES = 4_000_000
PAIR_BITS = 24


def number_words(texts: Iterable[bytes]) -> tuple[np.ndarray, list[bytes]]:
    """The texts as word numbers, 0 between pieces, and the word of each number."""
    number = {BREAK: 0}
    words = BREAK.join(texts).translate(FOLD).replace(BREAK, b" " + BREAK + b" ").split()
    return np.array([number.setdefault(w, len(number)) for w in words], np.int64), list(number)


def pair_slots(ids: np.ndarray, words: list[bytes], lang: str) -> tuple[np.ndarray, np.ndarray]:
    """Whether each word and the next are a pair, and the pair's slot in the table of ``2 ** PAIR_BITS``."""
    seed = xxhash.xxh32_intdigest(lang)
    hashes = np.array([xxhash.xxh3_64_intdigest(w, seed) for w in words], np.uint64)
    mixed = (hashes[ids[:-1]] * np.uint64(0x9E3779B97F4A7C15)) ^ hashes[ids[1:]]
    slots = (mixed * np.uint64(0xD6E8FEB86659FD93)) >> np.uint64(64 - PAIR_BITS)
    return (ids[:-1] > 0) & (ids[1:] > 0), slots.astype(np.int64)


def _chunks(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple[str, np.ndarray, list[bytes]]]:
    """Numbered words of a few megabytes of text of one language at a time."""
    for batch in batches:
        for lang in batch.column("lang").unique():
            rows = batch.filter(pa.compute.equal(batch.column("lang"), lang))
            for part in by_size(rows, "text", CHUNK_BYTES):
                ids, words = number_words(utf8_bytes(part.column("text")))
                if len(words) > 1:
                    yield lang.as_py(), ids, words


def _count_pairs(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for lang, ids, words in _chunks(batches):
        pair, slots = pair_slots(ids, words, lang)
        slot, n = np.unique(slots[pair], return_counts=True)
        yield pa.RecordBatch.from_arrays([pa.array(slot.astype(np.int32)), pa.array(n)], names=["slot", "n"])


def _suffixes(frequent, longest: int):
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = np.frombuffer(frequent.value, np.uint8)
        for lang, ids, words in _chunks(batches):
            pair, slots = pair_slots(ids, words, lang)
            joined = np.append(pair & (table[slots >> 3] >> (slots & 7) & 1).astype(bool), np.zeros(longest, bool))
            depth, onward = np.ones(len(ids), np.int64), joined[: len(ids)]
            for k in range(1, longest):
                depth += onward
                onward = onward & joined[k : k + len(ids)]
            alone = np.bincount(ids[(depth == 1) & (ids > 0)], minlength=len(words))
            start = np.flatnonzero(depth > 1)
            padded = np.append(ids, np.zeros(longest, np.int64))
            rows = np.stack([np.where(depth[start] > k, padded[start + k], 0) for k in range(longest)], axis=1)
            rows, n = np.unique(rows.astype(np.int32), axis=0, return_counts=True)
            flat = np.concatenate([np.flatnonzero(alone), rows[rows > 0]])
            sizes = np.concatenate([np.ones(np.count_nonzero(alone), np.int64), (rows > 0).sum(axis=1)])
            names = pa.array(words[1:], pa.binary()).cast(pa.string())
            suffix = pa.ListArray.from_arrays(pa.array(np.append(0, np.cumsum(sizes)), pa.int32()), names.take(pa.array(flat - 1)))
            counts = pa.array(np.concatenate([alone[alone > 0], n]))
            yield pa.RecordBatch.from_arrays([pa.array([lang] * len(suffix)), suffix, counts], names=["lang", "words", "n"])

    return run


def _node_totals(least: int):
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        path: list[list] = []  # from the language down: step, occurrences, whether it may go on in another range
        found: list[tuple] = []

        def close() -> None:
            steps = [p[0] for p in path]
            _, total, open_range = path.pop()
            if path:
                path[-1][1] += total
            if total >= least or open_range:
                found.append((steps[0], steps[1:], total))

        def take() -> pa.RecordBatch:
            lang, words, n = zip(*found, strict=True)
            found.clear()
            return pa.RecordBatch.from_arrays(
                [pa.array(lang, pa.string()), pa.array(words, pa.list_(pa.string())), pa.array(n, pa.int64())], names=["lang", "words", "n"]
            )

        first = True
        for batch in batches:
            for lang, words, n in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                steps = [lang, *words]
                same = 0
                while same < min(len(path), len(steps)) and path[same][0] == steps[same]:
                    same += 1
                while len(path) > same:
                    close()
                path.extend([s, 0, first] for s in steps[same:])
                path[-1][1] += n
                first = False
            if len(found) > 10_000:
                yield take()
        for node in path:
            node[2] = True
        while path:
            close()
        if found:
            yield take()

    return run


def phrase_counts(texts: DataFrame, least: int = 100, longest: int = 5, range_rows: int = 2_000_000) -> DataFrame:
    """(lang, words, n) of every phrase of up to ``longest`` words that occurs ``least`` times or more.

    ``texts`` has the columns lang and text, without nulls. The phrase without words counts all words of its language.
    ``range_rows`` is the number of different suffixes, counted per few megabytes of text, that one task takes.
    """
    spark = texts.sparkSession
    slots = texts.mapInArrow(_count_pairs, "slot int, n long").groupBy("slot").agg(F.sum("n").alias("n")).where(F.col("n") >= least)
    bits = slots.groupBy(F.shiftright("slot", 3).alias("at")).agg(F.bit_or(F.expr("shiftleft(1, slot & 7)")).alias("bits")).toArrow()
    table = np.zeros(2**PAIR_BITS // 8, np.uint8)
    table[bits["at"].to_numpy()] = bits["bits"].to_numpy()
    frequent = spark.sparkContext.broadcast(table.tobytes())

    suffixes = cut_lineage(texts.mapInArrow(_suffixes(frequent, longest), "lang string, words array<string>, n long"), "suffixes")
    ranges = math.ceil(suffixes.count() / range_rows) or 1
    ordered = suffixes.repartitionByRange(ranges, "lang", "words").sortWithinPartitions("lang", "words")
    nodes = ordered.mapInArrow(_node_totals(least), "lang string, words array<string>, n long")
    whole = nodes.groupBy("lang", "words").agg(F.sum("n").alias("n"))
    return whole.where((F.col("n") >= least) | (F.size("words") == 0))


def collocations(
    docs: DataFrame, lang_col: str = "lang", text_col: str = "text", least: int = 100, longest: int = 5, covered: int = 100, top: int = 2000,
) -> DataFrame:
    """The ``top`` phrases of each language: lang, rank, phrase, a, l, r, n, score.

    Words are lower-cased in A-Z and end at spaces and tabs; a phrase never crosses ``. , ; : ! ?`` or a line's end.
    ``a`` counts the phrase, ``l`` and ``r`` its parts at the weakest cut, ``n`` all words of the language, and the
    score is ``1000 a n / (l r)``, rounded down. A phrase goes if a longer one that holds it is found in at least ``covered``
    percent of its places. Null and empty texts have no words, a null language counts as ``und``, repeated rows count
    each time, and an empty table gives no phrases.
    """
    texts = docs.select(F.coalesce(F.col(lang_col), F.lit("und")).alias("lang"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    counts = cut_lineage(phrase_counts(texts, least, longest).select("lang", "words", F.array_join("words", " ").alias("phrase"), "n"), "phrases")
    phrases = counts.where(F.size("words") > 1).withColumnRenamed("n", "a")

    def part(name: str) -> DataFrame:
        return counts.where(F.size("words") > 0).select("lang", F.col("phrase").alias(f"{name}_part"), F.col("n").alias(name))

    size = F.size("words")
    cuts = phrases.select("*", F.explode(F.sequence(F.lit(1), size - 1)).alias("k")).select(
        "lang", "phrase", "a", "k", F.array_join(F.slice("words", 1, F.col("k")), " ").alias("l_part"),
        F.array_join(F.slice("words", F.col("k") + 1, size - F.col("k")), " ").alias("r_part"),
    )
    score = F.expr("1000 * (cast(a as decimal(19, 0)) * cast(n as decimal(19, 0))) div (cast(l as decimal(19, 0)) * cast(r as decimal(19, 0)))")
    totals = counts.where(size == 0).select("lang", "n")
    scored = cuts.join(part("l"), ["lang", "l_part"]).join(part("r"), ["lang", "r_part"]).join(totals, "lang").withColumn("score", score)
    weakest = scored.groupBy("lang", "phrase", "a", "n").agg(F.min(F.struct("score", "k", "l", "r")).alias("cut"))

    # what holds a phrase in enough places also does so with one word more, so the next longer phrases decide
    inner = F.explode(F.array(F.slice("words", 1, size - 1), F.slice("words", 2, size - 1)))
    longer = phrases.where(size > 2).select("lang", inner.alias("inner"), "a")
    longer = longer.groupBy("lang", F.array_join("inner", " ").alias("phrase")).agg(F.max("a").alias("held"))
    kept = weakest.join(longer, ["lang", "phrase"], "left").where(F.col("held").isNull() | (100 * F.col("held") < covered * F.col("a")))

    order = Window.partitionBy("lang").orderBy(F.desc("cut.score"), F.desc("a"), "phrase")
    ranked = kept.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top)
    return ranked.select("lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "cut.l", "cut.r", "n", "cut.score")
