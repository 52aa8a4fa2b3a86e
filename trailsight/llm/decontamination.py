"""Benchmark passages in a corpus, edits included.

No passage within the allowed edits is missed. An item that may have k edits is given k + 1 seeds, short
strings that don't overlap: k edits can't touch all of them, so one is in the text unchanged. Seeds are
placed where the item is least like the others, and texts are looked up at every byte. Seeds that lie side
by side form groups. By the same count, some group of g seeds has fewer than g edits, so a seed that is met
counts only if its group is there too, which is computed for many places at once. What is left is verified
on a window of the item's own size, by exact edit distance.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, LongType, StructField, StructType

from trailsight.llm.columns import utf8_bytes

SEED = 8  # most bytes in a seed
GROUP = 64  # most bytes in a group, one for each bit of a word
MARGIN = 2 * GROUP  # zero bytes around texts, so that groups can be compared at their ends
SECTION = 400  # bytes of an item whose seeds are placed together
#: lower case, and one kind of white space; lengths stay
PLAIN = bytes(32 if b in b"\t\n\v\f\r" else b + 32 if 65 <= b <= 90 else b for b in range(256))


def strings_at(data: np.ndarray, begin: int, end: int) -> np.ndarray:
    """The SEED bytes from each position on, as one number; ``data`` has as many after ``end``."""
    return np.ndarray(end - begin, "<u8", data, begin, (1,)).astype(np.uint64)


def first_bytes(strings: np.ndarray, size: int) -> np.ndarray:
    return strings & np.uint64(2 ** (8 * size) - 1)


def place_seeds(cost: np.ndarray, n: int) -> list[tuple[int, int]]:
    """(start, size) of ``n`` seeds that don't overlap, with the least sum of ``cost[size - 1, start]``."""
    m = cost.shape[1]
    best, sizes = np.zeros(m + 1), []
    for _ in range(n):
        after, size = np.full(m + 1, np.inf), np.zeros(m + 1, np.int64)
        for k in range(1, min(SEED, m) + 1):
            total = best[: m - k + 1] + cost[k - 1, : m - k + 1]
            less = total < after[k:]
            after[k:][less], size[k:][less] = total[less], k
        best = np.minimum.accumulate(after)
        size[best < after] = 0  # no seed ends here
        sizes.append(size)
    seeds, end = [], m
    for size in reversed(sizes):
        while size[end] == 0:
            end -= 1
        k = int(size[end])
        end -= k
        seeds.append((end, k))
    return seeds[::-1]


def group_seeds(seeds: list[tuple[int, int]]) -> list[list[tuple[int, int]]]:
    """Seeds side by side in groups of at most GROUP bytes."""
    if seeds[-1][0] + seeds[-1][1] - seeds[0][0] <= GROUP:
        return [seeds]
    half = len(seeds) // 2
    return group_seeds(seeds[:half]) + group_seeds(seeds[half:])


@dataclass(frozen=True)
class PassageIndex:
    """Seeds of a block of items, and the groups they belong to."""

    items: list[bytes]
    keys: dict[int, tuple[np.ndarray, np.ndarray, np.ndarray]]  # by size: a table of hashes, sorted keys, their seeds
    seeds: np.ndarray  # item, offset in the item, group, offset in the group
    groups: np.ndarray  # bytes, edits allowed
    places: np.ndarray  # for each group and the last six bits of a byte, the places in the group that have them

    @staticmethod
    def build(items: list[bytes], max_share: float) -> PassageIndex:
        data = np.frombuffer(b"".join(items) + bytes(SEED), np.uint8)
        strings = strings_at(data, 0, len(data) - SEED)
        cost = np.empty((SEED, len(strings)))
        for size in range(1, SEED + 1):
            _, same, count = np.unique(first_bytes(strings, size), return_inverse=True, return_counts=True)
            cost[size - 1] = count[same] - 1 + 2.0 ** (3 - size)
        seeds, sizes, keys, groups, places, begin = [], [], [], [], [], 0
        for i, item in enumerate(items):
            m, n = len(item), int(max_share * len(item)) + 1
            parts, own = -(-m // SECTION), []
            for k in range(parts):
                low, high = m * k // parts, m * (k + 1) // parts
                here = place_seeds(cost[:, begin + low : begin + high], n * (k + 1) // parts - n * k // parts)
                own += [(low + start, size) for start, size in here]
            for group in group_seeds(own):
                first, end = group[0][0], sum(group[-1])
                for start, size in group:
                    seeds.append((i, start, len(groups), start - first))
                    sizes.append(size)
                    keys.append(int.from_bytes(item[start : start + size], "little"))
                groups.append((end - first, len(group) - 1))
                # a group fills the upper bits of its words; the lower ones fit any byte
                has = np.full(64, 2 ** (GROUP - end + first) - 1, np.uint64)
                for bit, byte in enumerate(item[first:end], GROUP - end + first):
                    has[byte & 63] |= np.uint64(1 << bit)
                places.append(has)
            begin += m
        sizes, keys = np.array(sizes), np.array(keys, np.uint64)
        bits = min((32 * len(keys)).bit_length(), 24)
        by_size = {}
        for size in np.unique(sizes).tolist():
            of_size = np.flatnonzero(sizes == size)
            of_size = of_size[np.argsort(keys[of_size], kind="stable")]
            known = np.zeros(1 << bits, bool)
            known[hashes(keys[of_size], known)] = True
            by_size[size] = known, keys[of_size], of_size
        return PassageIndex(items, by_size, np.array(seeds), np.array(groups), np.array(places))

    def candidates(self, data: np.ndarray, step: int = 1 << 18) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """(seeds, their positions) in ``data`` whose groups are there too; MARGIN bytes at both ends are no text."""
        for begin in range(MARGIN, len(data) - MARGIN, step):
            strings = strings_at(data, begin, min(begin + step, len(data) - MARGIN))
            for size, (known, keys, seeds) in self.keys.items():
                here = first_bytes(strings, size)
                at = np.flatnonzero(known[hashes(here, known)])
                low, high = (np.searchsorted(keys, here[at], side) for side in ("left", "right"))
                at, low, count = (x[high > low] for x in (at, low, high - low))
                for part in range(0, len(at), 1 << 13):
                    n = count[part : part + (1 << 13)]
                    nth = np.arange(n.sum()) - np.repeat(np.cumsum(n) - n, n)
                    seed = seeds[np.repeat(low[part : part + (1 << 13)], n) + nth]
                    position = begin + np.repeat(at[part : part + (1 << 13)], n)
                    near = self.has_group(data, seed, position)
                    yield seed[near], position[near]

    def has_group(self, data: np.ndarray, seed: np.ndarray, position: np.ndarray) -> np.ndarray:
        """Whether each seed's group is around its position with no more edits than allowed, or seems to be.

        This is ``best_match`` for many groups at once. It compares six bits of each byte.
        """
        if not len(seed):
            return np.zeros(0, bool)
        group = self.seeds[seed, 2]
        size, edits = self.groups[group].T
        at, row = position - self.seeds[seed, 3] - edits, group * 64
        places, one, top = self.places.ravel(), np.uint64(1), np.uint64(GROUP - 1)
        up, down = ~np.uint64(0) << (GROUP - size).astype(np.uint64), np.zeros(len(seed), np.uint64)
        distance, least = size.copy(), size.copy()
        for k in range(int((size + 2 * edits).max())):
            eq = places[row + (data[at + k] & 63)]
            x = (((eq & up) + up) ^ up) | eq | down
            plus, minus = down | ~(x | up), up & x
            distance += (plus >> top).view(np.int64) - (minus >> top).view(np.int64)
            np.minimum(least, distance, out=least)
            plus, minus, eq = plus << one, minus << one, eq | down
            up, down = minus | ~(eq | plus), plus & eq
        return least <= edits


def hashes(keys: np.ndarray, table: np.ndarray) -> np.ndarray:
    """Where each key belongs in a table whose length is a power of two."""
    return (keys * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(65 - len(table).bit_length())


def best_match(item: bytes, text: bytes) -> tuple[int, int]:
    """(distance, end) of the part of ``text`` with the least edit distance to ``item``, bit-parallel."""
    where: dict[int, int] = {}
    for i, b in enumerate(item):
        where[b] = where.get(b, 0) | 1 << i
    m = len(item)
    full, top = (1 << m) - 1, 1 << (m - 1)
    up, down, distance = full, 0, m
    best = (m, 0)
    for j, b in enumerate(text, 1):
        eq = where.get(b, 0)
        x = (((eq & up) + up) ^ up) | eq | down
        plus, minus = down | (~(x | up) & full), up & x
        distance += bool(plus & top) - bool(minus & top)
        plus, minus = plus << 1 & full, minus << 1 & full
        up, down = minus | (~(eq | down | plus) & full), plus & (eq | down)
        if distance < best[0]:
            best = (distance, j)
    return best


def verify(item: bytes, text: bytes, begin: int, max_distance: int) -> tuple[int, int, int] | None:
    """(start, end, distance) of the item near ``begin``, if it is there within ``max_distance`` edits."""
    low, high = max(begin - max_distance, 0), begin + len(item) + max_distance
    region = text[low:high]
    exact = region.find(item)
    if exact >= 0:
        return low + exact, low + exact + len(item), 0
    distance, end = best_match(item, region)
    if distance > max_distance:
        return None
    _, back = best_match(item[::-1], region[:end][::-1])
    return low + end - back, low + end, distance


def _search(index, max_share: float):
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = index.value
        for batch in batches:
            rows: list[tuple] = []
            texts = [x.translate(PLAIN) for x in utf8_bytes(batch.column("text"))]
            first = 0
            while first < len(texts):  # some megabytes of text at a time
                last, size = first, 0
                while last < len(texts) and (size < 4e6 or last == first):
                    size += len(texts[last])
                    last += 1
                part = texts[first:last]
                rows += _verified(known, part, first, max_share)
                first = last
            doc, item, start, length, distance = zip(*rows) if rows else [()] * 5
            yield pa.RecordBatch.from_arrays(
                [batch.column("id").take(pa.array(doc, pa.int64())), pa.array(item, pa.int32()), pa.array(start, pa.int64()),
                 pa.array(length, pa.int64()), pa.array(distance, pa.int64())],
                names=["id", "item", "start", "length", "distance"],
            )

    return run


def _verified(known: PassageIndex, part: list[bytes], first: int, max_share: float) -> Iterator[tuple]:
    """Matches without repeats: one for each place where an item lies."""
    begin = MARGIN + np.cumsum([0, *map(len, part)])
    data = np.frombuffer(bytes(MARGIN) + b"".join(part) + bytes(MARGIN), np.uint8)
    found: set[tuple[int, int, int]] = set()
    for seed, position in known.candidates(data):
        item, offset = known.seeds[seed, :2].T
        doc = np.searchsorted(begin, position, "right") - 1
        # an item may seem to begin before its text when the front of it is missing
        found.update(zip(item.tolist(), doc.tolist(), (position - offset - begin[doc]).tolist()))
    placed: dict[tuple[int, int], int] = {}
    for item, doc, at in sorted(found):
        if at < placed.get((item, doc), -(10**9)):
            continue
        match = verify(known.items[item], part[doc], at, int(max_share * len(known.items[item])))
        if match:
            start, end, distance = match
            placed[item, doc] = start + (end - start) // 2
            yield first + doc, item, start, end - start, distance


def find_passages(
    docs: DataFrame, items: DataFrame, id_col: str = "doc_id", text_col: str = "text", item_col: str = "item_id",
    item_text_col: str = "text", max_share: float = 0.15, block_bytes: int = 2_000_000,
) -> DataFrame:
    """Where benchmark items lie in documents: ``id_col``, ``item_col``, start, length (bytes), distance.

    An item is found wherever a stretch of a document has at most ``max_share`` of its length in edits, which
    is under a half; case and kinds of white space don't count. The items are a query set: they are sent to
    all tasks in blocks of at most ``block_bytes`` of text (or one item), and the documents are read once for
    each block. Items of any length are found, but null and blank ones never; a null text holds none.
    Repeated rows of either table give repeated matches.
    """
    if not 0 <= max_share < 0.5:
        raise ValueError("max_share must be at least 0 and under a half")
    spark = docs.sparkSession
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    schema = StructType([texts.schema["id"], StructField("item", IntegerType()), *(StructField(c, LongType()) for c in ("start", "length", "distance"))])
    item_schema = StructType([StructField("item", IntegerType()), StructField("found_id", items.schema[item_col].dataType)])
    rows = items.where(F.col(item_text_col).rlike(r"\S")).select(F.col(item_col), F.col(item_text_col))

    result = None
    for block in _blocks(rows.toLocalIterator(), block_bytes):
        index = spark.sparkContext.broadcast(PassageIndex.build([text for _, text in block], max_share))
        names = spark.createDataFrame([(i, name) for i, (name, _) in enumerate(block)], item_schema)
        found = texts.mapInArrow(_search(index, max_share), schema).join(F.broadcast(names), "item").select(
            F.col("id").alias(id_col), F.col("found_id").alias(item_col), "start", "length", "distance"
        )
        result = found if result is None else result.unionByName(found)
    if result is None:
        none = texts.where("false").select(F.col("id").alias(id_col), F.lit(None).cast(item_schema["found_id"].dataType).alias(item_col))
        result = none.select("*", *(F.lit(0).cast("long").alias(c) for c in ("start", "length", "distance")))
    return result


def _blocks(rows: Iterable, block_bytes: int) -> Iterator[list[tuple]]:
    block, size = [], 0
    for name, text in rows:
        data = text.encode().translate(PLAIN)
        if block and size + len(data) > block_bytes:
            yield block
            block, size = [], 0
        block.append((name, data))
        size += len(data)
    if block:
        yield block
