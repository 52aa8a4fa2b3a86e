"""Near-duplicate texts by weighted minwise hashing.

A text is the multiset of its five-word shingles. Each shingle throws hashed darts, the more the heavier it
is: the darts of one unit of weight arrive like a Poisson process whose times its hash determines. Each dart
lands on a coordinate of the signature, which keeps its earliest dart. Only darts up to a time that fills the
signature are thrown, so the cost follows the number of shingles, not that times the signature's length. Two
texts agree on a coordinate with the probability of their weighted Jaccard similarity.

Texts that share a band of coordinates are candidates. Each is compared with a few leaders of its band's bucket, not
with all of it, and the links that hold are followed to connected classes. Where a bucket still holds several classes,
two of its texts may be similar though neither is similar to a leader. Their rarest shingles tell which texts of
different classes can be, and those are compared too, so no link between classes is lost.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf
from pyspark.sql.types import DoubleType

from trailsight.llm.columns import by_size, content_key, utf8_bytes
from trailsight.session import cut_lineage

SHINGLE_WORDS = 5
BANDS, ROWS = 24, 5  # at a similarity of 0.8, all bands miss a pair once in 10,000
ORDERS = 3
SLICE_BYTES = 2_000_000
GOLDEN, MIX_A, MIX_B = np.uint64(0x9E3779B97F4A7C15), np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)
PLACES = np.array([0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9, 0xD6E8FEB86659FD93, 0xA0761D6478BD642F], np.uint64)


def mix(x: np.ndarray) -> np.ndarray:
    """A 64-bit hash of 64-bit numbers."""
    x = (x ^ (x >> np.uint64(30))) * MIX_A
    x = (x ^ (x >> np.uint64(27))) * MIX_B
    return x ^ (x >> np.uint64(31))


class Shingles:
    """The shingles of texts as numbers; words keep theirs within a task."""

    def __init__(self, remember: int = 200_000):
        self.known: dict[bytes, int] = {}
        self.remember = remember

    def weighted(self, data: bytes) -> np.ndarray:
        """A number for each unit of weight: a shingle that occurs three times gives three, the same in each text.

        A text of fewer than five words is one shingle; one without words has none.
        """
        words = data.split()
        if not words:
            return np.empty(0, np.uint64)
        if len(self.known) > self.remember:
            self.known.clear()
        for w in set(words).difference(self.known):
            self.known[w] = xxhash.xxh3_64_intdigest(w)
        h = np.fromiter(map(self.known.__getitem__, words), np.uint64, len(words))
        n = max(len(h) - SHINGLE_WORDS + 1, 1)
        runs = sum(h[k : k + n] * PLACES[k] for k in range(min(SHINGLE_WORDS, len(h))))
        runs.sort()
        first = np.r_[True, runs[1:] != runs[:-1]]
        count = np.arange(n) - np.maximum.accumulate(np.where(first, np.arange(n), 0))
        return mix(runs + count.astype(np.uint64) * GOLDEN)


def signature(units: np.ndarray, size: int = BANDS * ROWS) -> np.ndarray:
    """The earliest dart of each coordinate."""
    best_time, best = np.full(size, np.inf), np.zeros(size, np.uint64)
    limit = size * (np.log(size) + 1) / len(units)
    dart = mix(units + GOLDEN)
    time = -np.log1p(-(dart >> np.uint64(11)).astype(float) * 2.0**-53)
    while True:
        active = np.flatnonzero(time <= limit)
        while len(active):
            # later darts are written first, so that the earliest stays
            order = active[np.argsort(-time[active], kind="stable")]
            place = (mix(dart[order]) % np.uint64(size)).astype(np.int64)
            new_time, new = np.full(size, np.inf), np.zeros(size, np.uint64)
            new_time[place], new[place] = time[order], dart[order]
            earlier = new_time < best_time
            best_time[earlier], best[earlier] = new_time[earlier], new[earlier]
            dart[active] = mix(dart[active] + GOLDEN)
            time[active] -= np.log1p(-(dart[active] >> np.uint64(11)).astype(float) * 2.0**-53)
            active = active[time[active] <= limit]
        if np.isfinite(best_time).all():
            return best
        limit *= 2


def _signatures(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    shingles, number = Shingles(), np.arange(BANDS, dtype=np.uint64)
    for batch in (part for whole in batches for part in by_size(whole, "text", SLICE_BYTES)):
        keys, bands = [], []
        for i, data in enumerate(utf8_bytes(batch.column("text"))):
            units = shingles.weighted(data)
            if len(units):
                keys.append(i)
                bands.append(mix((signature(units).reshape(BANDS, ROWS) * PLACES).sum(1) + number))
        flat = np.concatenate(bands).view(np.int64) if bands else np.empty(0, np.int64)
        yield pa.RecordBatch.from_arrays(
            [batch.column("text_key").take(pa.array(keys, pa.int64())), pa.ListArray.from_arrays(np.arange(len(keys) + 1, dtype=np.int32) * BANDS, flat)],
            names=["text_key", "bands"],
        )


@arrow_udf(DoubleType())
def similarity(a: pa.Array, b: pa.Array) -> pa.Array:
    """Weighted Jaccard similarity of the shingles of two texts."""
    shingles = Shingles()

    def compare(x: bytes, y: bytes) -> float:
        p, q = shingles.weighted(x), shingles.weighted(y)
        both = len(np.intersect1d(p, q, assume_unique=True))
        return both / max(len(p) + len(q) - both, 1)

    found: list[float] = []
    for first in range(0, len(a), 100):
        found.extend(map(compare, utf8_bytes(a.slice(first, 100)), utf8_bytes(b.slice(first, 100))))
    return pa.array(found, pa.float64())


def connected_classes(links: DataFrame) -> DataFrame:
    """(node, root) for each node of ``links`` (a, b): the least node that it is connected with.

    Each round points every node to the least node near it, alternately from its larger and from its smaller
    neighbours, so chains shrink by halves. Groups are only ever aggregated, never gathered.
    """
    links = cut_lineage(links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a != b").distinct(), "links")
    before = None
    while True:
        # all larger neighbours of a node are linked with its least neighbour
        both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.least(F.min("b"), F.first("a")).alias("m"))
        large = both.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b")).distinct()
        # a node and its smaller neighbours are linked with the least of them
        low = large.groupBy("a").agg(F.min("b").alias("m"))
        small = large.join(low, "a").select(F.explode(F.array(F.struct("a", F.col("m").alias("b")), F.struct(F.col("b").alias("a"), F.col("m").alias("b")))).alias("e"))
        links = cut_lineage(small.select("e.*").where("a != b").distinct(), "links")
        state = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before:
            return links.select(F.col("a").alias("node"), F.col("b").alias("root"))
        before = state


def leader_pairs(texts: DataFrame) -> DataFrame:
    """Pairs (a, b) of keys: each text of a bucket with the bucket's leaders."""
    signed = cut_lineage(
        texts.mapInArrow(_signatures, "text_key struct<a:bigint,b:int>, bands array<bigint>").dropDuplicates(["text_key"]),
        "signatures",
    )
    every = signed.select("text_key", F.explode("bands").alias("band"))
    # most bands belong to one text alone, which no other text can meet there
    repeated = cut_lineage(every.groupBy("band").agg(F.count("*").alias("n")).where("n > 1").select("band"), "repeated-bands")
    banded = cut_lineage(every.join(repeated, "band"), "bands")
    # the first and last text of each order lead; the orders are the same in all buckets, so a group meets few leaders
    orders = [F.struct(F.xxhash64(F.lit(k), "text_key"), "text_key") for k in range(ORDERS)]
    leaders = banded.groupBy("band").agg(F.array(*(pick(o)["text_key"] for o in orders for pick in (F.min, F.max))).alias("leaders"))
    return cut_lineage(
        banded.join(cut_lineage(leaders, "leaders"), "band")  # written first, so that Spark can split a large bucket
        .select(F.col("text_key").alias("x"), F.explode("leaders").alias("y")).where("x != y")
        .select(F.least("x", "y").alias("a"), F.greatest("x", "y").alias("b")).distinct(),
        "candidates",
    )


def similar_pairs(pairs: DataFrame, texts: DataFrame, threshold: float) -> DataFrame:
    """Those ``pairs`` (a, b) whose texts are at least that similar."""
    side = lambda name: texts.select(F.col("text_key").alias(name), F.col("text").alias(f"text_{name}"))
    return pairs.join(side("a"), "a").join(side("b"), "b").where(similarity("text_a", "text_b") >= threshold).select("a", "b")


def _units(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    shingles = Shingles()
    for batch in (part for whole in batches for part in by_size(whole, "text", SLICE_BYTES)):
        units = pa.array([shingles.weighted(x).view(np.int64) for x in utf8_bytes(batch.column("text"))], pa.list_(pa.int64()))
        yield pa.RecordBatch.from_arrays([batch.column("text_key"), batch.column("root"), units], names=["text_key", "root", "units"])


def open_pairs(pairs: DataFrame, texts: DataFrame, roots: DataFrame, threshold: float) -> DataFrame:
    """Pairs (a, b) of different classes that may be similar, though their bucket's leaders did not link them.

    Similar texts share all but a small part of their shingles. With each text's shingles in order from rare to
    frequent, the first that two similar texts share must leave enough behind it in both. Texts whose rarest
    shingles are their own therefore pair with none, and the texts of one class never pair with each other.
    """
    classed = texts.join(roots.withColumnRenamed("node", "text_key"), "text_key", "left").withColumn("root", F.coalesce("root", "text_key"))
    both = pairs.select(F.explode(F.array(F.struct(F.col("a").alias("x"), F.col("b").alias("y")), F.struct(F.col("b").alias("x"), F.col("a").alias("y")))).alias("p")).select("p.*")
    side = lambda name: classed.select(F.col("text_key").alias(name), F.col("root").alias(f"root_{name}"))
    apart = both.join(side("x"), "x").join(side("y"), "y").where("root_x != root_y").select("x").distinct()
    # a bucket of several classes has a leader that is apart from some text, and all its texts were paired with that leader
    undecided = both.join(apart, "x", "left_semi").select(F.explode(F.array("x", "y")).alias("text_key")).distinct()

    units = cut_lineage(
        classed.join(undecided, "text_key", "left_semi").select("text_key", "root", "text")
        .mapInArrow(_units, "text_key struct<a:bigint,b:int>, root struct<a:bigint,b:int>, units array<bigint>"),
        "shingles",
    ).select("text_key", "root", F.size("units").alias("size"), F.explode("units").alias("unit"))
    shared = units.groupBy("unit", "root").agg(F.count("*").alias("n")).groupBy("unit").agg(
        F.sum("n").alias("n"), F.count("*").alias("classes"), F.max(F.struct("n", "root"))["root"].alias("main")
    ).where("n > 1")
    rare_last = Window.partitionBy("text_key").orderBy(F.desc("n"), F.desc("unit"))
    places = cut_lineage(
        units.join(shared, "unit").withColumn("left", F.row_number().over(rare_last))  # shared shingles from this one on
        .where((F.col("classes") > 1) & (F.col("left") >= threshold * F.col("size") - 1e-6)).drop("n", "classes"),
        "rare-shingles",
    )
    x, y = places.where("root != main").alias("x"), places.alias("y")
    enough = F.least("x.left", "y.left") >= threshold / (1 + threshold) * (F.col("x.size") + F.col("y.size")) - 1e-6
    met = x.join(y, (F.col("x.unit") == F.col("y.unit")) & (F.col("x.root") != F.col("y.root")) & enough)
    return met.select(F.least("x.text_key", "y.text_key").alias("a"), F.greatest("x.text_key", "y.text_key").alias("b")).distinct()


def text_classes(texts: DataFrame, threshold: float) -> DataFrame:
    """(node, root) for each of the ``texts`` (text_key, text) that is similar to another: the least key of its class."""
    pairs = leader_pairs(texts)
    wanted = pairs.select(F.explode(F.array("a", "b")).alias("text_key")).distinct()
    known = cut_lineage(texts.join(wanted, "text_key", "left_semi").dropDuplicates(["text_key"]), "candidate-texts")
    roots = connected_classes(similar_pairs(pairs, known, threshold))
    more = similar_pairs(open_pairs(pairs, known, roots, threshold), known, threshold)
    return connected_classes(roots.select(F.col("node").alias("a"), F.col("root").alias("b")).unionByName(more))


def near_duplicate_classes(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", threshold: float = 0.8) -> DataFrame:
    """One row for each row of ``docs``: ``id_col``, text_key, class_id, and keep, true for one text of each class.

    A class holds the texts that links of at least ``threshold`` connect, and ``class_id`` is its least id.
    Equal texts are one text, whatever their ids; null counts as empty. An empty table gives an empty table.
    """
    keyed = docs.select(F.col(id_col).alias("id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    keyed = keyed.select("id", content_key("text").alias("text_key"), "text")
    roots = text_classes(keyed.select("text_key", "text"), threshold)
    ids = keyed.groupBy("text_key").agg(F.min("id").alias("least_id"))
    classed = ids.join(roots.withColumnRenamed("node", "text_key"), "text_key", "left").withColumn("root", F.coalesce("root", "text_key"))
    least = classed.groupBy("root").agg(F.min("least_id").alias("class_id"), F.min(F.struct(F.col("least_id").isNull(), "least_id", "text_key"))["text_key"].alias("kept"))
    result = classed.join(least, "root").select("text_key", "class_id", (F.col("kept") == F.col("text_key")).alias("keep"))
    return keyed.select(F.col("id").alias(id_col), "text_key").join(result, "text_key")
