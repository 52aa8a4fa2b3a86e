"""Toxicity by compression distance.

Two zstandard dictionaries are built from labelled texts. Both hold the words that are common in
ordinary text; one adds the words typical of toxic texts, the other as many rare ordinary words. A window
of a text that compresses better with the first than with the second resembles toxic text. How many such
windows, and what gain over all of them, make a text toxic is calibrated on labelled texts that the dictionaries
have not seen. Case and punctuation don't count.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf
from pyspark.sql.types import ArrayType, BooleanType, DoubleType, LongType, StructField, StructType

from trailsight.llm.columns import content_key, utf8_bytes
from trailsight.session import cut_lineage

WINDOW_WORDS = 10
# Windows and dictionaries end alike: zstandard looks for no match in the last bytes of its input, and stores as it is what it can't make
# shorter. So each window's words lie before its last bytes, and each gets shorter.
WINDOW_END = bytes(range(14, 31)) * 6
GAINS = range(1, 9)  # bytes by which the toxic dictionary must win a window; which counts is calibrated


def plain_words(text: str | Column) -> Column:
    """A text's letters and digits in lower case, with a space for all between."""
    return F.regexp_replace(F.lower(text), r"[^\p{L}\p{N}]+", " ")


def compressor(content: bytes):
    """A function that compresses one window with a dictionary of the given content."""
    params = zstandard.ZstdCompressionParameters(
        strategy=zstandard.STRATEGY_LAZY, min_match=4, window_log=17, hash_log=16, chain_log=16, search_log=5,
        target_length=32, write_content_size=False, write_checksum=False, write_dict_id=False,
    )
    words = zstandard.ZstdCompressionDict(content, dict_type=zstandard.DICT_TYPE_RAWCONTENT)
    words.precompute_compress(compression_params=params)
    return zstandard.ZstdCompressor(dict_data=words, compression_params=params).compress


def window_gains(data: bytes, with_toxic, with_ordinary) -> list[int]:
    """By how many bytes the toxic dictionary wins each window of a text."""
    words = data.split()
    windows = (b" %b %b" % (b" ".join(words[i : i + WINDOW_WORDS]), WINDOW_END) for i in range(0, len(words), WINDOW_WORDS))
    return [len(with_ordinary(w)) - len(with_toxic(w)) for w in windows]


def count_hits(gains: list[int], least_gain: int) -> int:
    return sum(g >= least_gain for g in gains)


def features(hits: int, windows: int, gain: int) -> tuple[float, ...]:
    """What tells a text's class: its hits as such and against its length, and its gain in all, as chance would let it grow."""
    n = max(windows, 1)
    return 1.0, hits / n, math.log1p(hits), hits / math.sqrt(n), gain / math.sqrt(n)


@dataclass(frozen=True)
class ToxicityModel:
    toxic: bytes
    ordinary: bytes
    least_gain: int
    weights: tuple[float, ...]

    def score(self, gains: list[int]) -> float:
        x = sum(w * f for w, f in zip(self.weights, features(count_hits(gains, self.least_gain), len(gains), sum(gains))))
        return 1 / (1 + math.exp(-max(-500.0, min(500.0, x))))

    def column(self, text: str | Column) -> Column:
        """The score of each text, from 0 to 1; a null text is empty."""
        model = self

        @arrow_udf(DoubleType())
        def score(texts: pa.Array) -> pa.Array:
            a, b = compressor(model.toxic), compressor(model.ordinary)
            return pa.array([model.score(window_gains(x, a, b)) for x in utf8_bytes(texts)], pa.float64())

        return score(plain_words(text))


def build_dictionaries(texts: DataFrame, n_toxic: int, n_ordinary: int, ratio: float = 20) -> tuple[bytes, bytes]:
    """Dictionary contents; the words that tell the classes apart come last, the most frequent at the end, where references are shortest.

    ``texts`` has label and text. Words are counted by the texts that hold them.
    """
    found = texts.select("label", F.explode(F.array_distinct(F.split(plain_words("text"), " "))).alias("word")).where("word != ''")
    words = cut_lineage(found.groupBy("word").agg(F.count_if(F.col("label") == 1).alias("toxic"), F.count_if(F.col("label") == 0).alias("ordinary")), "toxicity-words")
    least, share = max(2, n_toxic // 50), ratio * n_toxic / max(n_ordinary, 1)
    collect = lambda rows: [r.word.encode() for r in rows.select("word").collect()]
    typical = collect(words.where((F.col("toxic") >= least) & (F.col("toxic") >= share * (F.col("ordinary") + 1))).orderBy("toxic", "word"))
    common = words.where("ordinary > 0").orderBy(F.desc("ordinary"), "word").limit(3000)
    common = collect(common.where("toxic > 0").orderBy("ordinary", F.desc("word")))
    rare = collect(words.where("ordinary = 2").orderBy(F.crc32("word"), "word").limit(len(typical)))
    return tuple(b" %b %b" % (b" ".join(common + some), WINDOW_END) for some in (typical, rare))


def window_hits(text: str, toxic: bytes, ordinary: bytes) -> Column:
    """The number of windows of each text, their gain in all, and how many of them are hits for each of GAINS."""

    @arrow_udf(ArrayType(LongType()))
    def count(texts: pa.Array) -> pa.Array:
        a, b = compressor(toxic), compressor(ordinary)
        gains = (window_gains(x, a, b) for x in utf8_bytes(texts))
        return pa.array([[len(g), sum(g), *(count_hits(g, least) for least in GAINS)] for g in gains], pa.list_(pa.int64()))

    return count(plain_words(text))


def fit_logistic(x: np.ndarray, y: np.ndarray, weight: np.ndarray) -> np.ndarray:
    """Weights of a logistic regression with a small ridge, by Newton's method."""
    w, ridge = np.zeros(x.shape[1]), np.full(x.shape[1], 0.1)
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        step = np.linalg.solve((x * (weight * p * (1 - p))[:, None]).T @ x + np.diag(ridge), x.T @ (weight * (y - p)) - ridge * w)
        w += step
        if np.abs(step).max() < 1e-8:
            break
    return w


def fit_toxicity(
    docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text", label_col: str = "toxic",
    texts_per_class: int = 3000,
) -> ToxicityModel | None:
    """Learn from at most ``texts_per_class`` labelled texts of each class, each read to its end.

    Texts stay in Spark's tasks; the driver gets words and counts. Ids with null or contradicting labels are
    left out. Without texts of both classes there is no model.
    """
    label = labels.where(F.col(label_col).isNotNull()).groupBy(F.col(id_col).alias("id")).agg(
        F.min(label_col).alias("label"), F.max(label_col).alias("other")
    ).where("label = other and id is not null").select("id", "label")
    share = {r.label: r["count"] for r in label.groupBy("label").count().collect()}
    chosen = [label.where(F.col("label") == c).orderBy(F.xxhash64("id"), "id").limit(texts_per_class) for c in (0, 1)]
    texts = cut_lineage(
        docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
        .join(F.broadcast(chosen[0].unionByName(chosen[1])), "id")
        .where("text is not null")
        .select("label", "text", content_key("text").alias("key")).dropDuplicates(["label", "key"]),
        "toxicity-texts",
    )
    keys = sorted((r.label, r.key) for r in texts.select("label", "key").collect())
    keys = [[key for label, key in keys if label == c] for c in (0, 1)]
    if min(map(len, keys)) < 2:
        return None
    # every other text of a class is for calibration
    halves = [(c, key, k % 2 == 1) for c in (0, 1) for k, key in enumerate(keys[c])]
    halves = docs.sparkSession.createDataFrame(halves, StructType([texts.schema["label"], texts.schema["key"], StructField("judge", BooleanType())]))
    texts = texts.join(F.broadcast(halves), ["label", "key"])
    toxic, ordinary = build_dictionaries(texts.where("not judge"), *(len(keys[c][::2]) for c in (1, 0)))
    judged = texts.where("judge").select("label", "key", window_hits("text", toxic, ordinary).alias("n")).collect()
    judged.sort(key=lambda r: (r.label, r.key))
    y = np.array([float(r.label) for r in judged])
    weight = np.where(y == 1, share[1] / y.sum(), share[0] / (len(y) - y.sum()))
    weight *= len(y) / weight.sum()
    fits = []
    for k, least_gain in enumerate(GAINS, 2):
        x = np.array([features(r.n[k], r.n[0], r.n[1]) for r in judged])
        w = fit_logistic(x, y, weight)
        fits.append((float(weight @ np.logaddexp(0, np.where(y == 1, -1, 1) * (x @ w))), least_gain, tuple(map(float, w))))
    _, least_gain, weights = min(fits)
    return ToxicityModel(toxic, ordinary, least_gain, weights)


def score_toxicity(docs: DataFrame, model: ToxicityModel | None, text_col: str = "text", score_col: str = "score") -> DataFrame:
    """``docs`` with ``score_col``, the probability that a text is toxic; 0 if there is no model.

    Every row stays. A null or empty text has no window and gets the score of a text without a hit.
    """
    return docs.withColumn(score_col, model.column(text_col) if model else F.lit(0.0))
