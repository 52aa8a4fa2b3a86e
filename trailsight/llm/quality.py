"""Text quality by weak supervision.

Simple rules look at each text and vote good or bad, or abstain. No rule is trusted by itself: from how
often the rules agree, expectation-maximisation estimates how often each is right on good and on bad
texts, and each text gets the posterior probability that it is good.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf
from pyspark.sql.types import LongType, StructField, StructType

from trailsight.llm.columns import utf8_bytes
from trailsight.session import cut_lineage

REPEAT_WORDS = 5
MEASURES = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_lines", "n_upper", "n_marks", "n_short"]
# five odd multipliers that turn the numbers of five words into the number of their sequence
MIX = np.array([0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9, 0xD6E8FEB86659FD93, 0xA0761D6478BD642F], np.uint64)


def repeated_words(words: list[bytes]) -> int:
    """Words that lie in a sequence of five which the text holds twice or more."""
    if len(words) <= REPEAT_WORDS:
        return 0
    number: dict[bytes, int] = {}
    ids = np.array([number.setdefault(w, len(number) + 1) for w in words], np.uint64)
    n = len(words) - REPEAT_WORDS + 1
    runs = sum(ids[k : k + n] * MIX[k] for k in range(REPEAT_WORDS))
    _, inverse, counts = np.unique(runs, return_inverse=True, return_counts=True)
    twice = counts[inverse] > 1
    inside = np.zeros(len(words), bool)
    for k in range(REPEAT_WORDS):
        inside[k : k + n] |= twice
    return int(inside.sum())


def measure(data: bytes) -> tuple[int, ...]:
    words = data.split()  # at the same white space as the pattern [\x20\x09-\x0D]+
    lines = data.split(b"\n")
    seen: set[bytes] = set()
    repeated = 0
    for line in lines:
        repeated += line in seen and not line.isspace() and line != b""
        seen.add(line)
    text = b"".join(words)
    return (
        len(words),
        len(text.decode("utf-8")),
        sum(map(text.count, (b"#", b"*", b"$", b"%", b"&", b"|", b"<", b">"))),
        repeated,
        repeated_words(words),
        len(lines),
        sum(map(bytes.isupper, words)),
        text.count(b"!") + text.count(b"?"),
        sum(len(w) < 4 for w in words),
    )


@arrow_udf(StructType([StructField(c, LongType()) for c in MEASURES]))
def text_measures(texts: pa.Array) -> pa.Array:
    rows = np.array([measure(x) for x in utf8_bytes(texts)], np.int64).reshape(-1, len(MEASURES))
    return pa.StructArray.from_arrays([pa.array(c) for c in rows.T], MEASURES)


def rule_votes() -> dict[str, Column]:
    """Each rule's vote: 1 good, 0 bad, null abstains."""
    words, chars = F.greatest("n_words", F.lit(1)), F.greatest("word_chars", F.lit(1))

    def vote(value: Column, good: Column, bad: Column) -> Column:
        return F.when(value.isNull(), None).when(good, 1).when(bad, 0)

    symbols, upper, marks = F.col("n_symbols") / chars, F.col("n_upper") / words, F.col("n_marks") / words
    lines, again, short = F.col("n_dup_lines") / F.col("n_lines"), F.col("n_repeat_words") / words, F.col("n_short") / words
    length = F.col("word_chars") / words
    return {
        "symbols": vote(symbols, symbols < 0.005, symbols > 0.03),
        "capitals": vote(upper, upper < 0.1, upper > 0.3),
        "marks": vote(marks, marks < 0.05, marks > 0.2),
        "lines": vote(lines, lines == 0, lines > 0.5),
        "repeats": vote(again, again < 0.05, again > 0.3),
        "short_words": vote(short, short > 0.2, short < 0.03),
        "word_length": vote(length, length.between(3.5, 9), (length < 2.5) | (length > 14)),
    }


def fit_accuracies(patterns: np.ndarray, counts: np.ndarray, rounds: int = 500) -> np.ndarray:
    """Posterior probability of good for each vote pattern (1 good, 0 bad, -1 abstains), by expectation-maximisation.

    The rules' thresholds are set so that they hardly ever vote bad on a good text, once in 200 at most. On bad
    texts each may miss most: there are many ways to be bad, and a rule sees few of them.
    """
    good, bad = (patterns == 1).astype(float), (patterns == 0).astype(float)
    prior, right_good, right_bad = 0.85, np.full(patterns.shape[1], 0.998), np.full(patterns.shape[1], 0.3)
    posterior = np.zeros(len(patterns))
    for _ in range(rounds):
        for_good = np.log(prior) + good @ np.log(right_good) + bad @ np.log(1 - right_good)
        for_bad = np.log(1 - prior) + bad @ np.log(right_bad) + good @ np.log(1 - right_bad)
        before, posterior = posterior, 1 / (1 + np.exp(np.clip(for_bad - for_good, -500, 500)))
        w_good, w_bad = counts * posterior, counts * (1 - posterior)
        prior = np.clip(w_good.sum() / counts.sum(), 0.01, 0.99)
        right_good = np.clip((w_good @ good + 2) / (w_good @ (good + bad) + 2.002), 0.995, 0.9999)
        right_bad = np.clip((w_bad @ bad + 1) / (w_bad @ (good + bad) + 3), 0.1, 0.9)
        if np.abs(posterior - before).max() < 1e-9:
            break
    return posterior


def score_quality(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row for each row of ``docs``: ``id_col``, the measures, and quality, the probability that it is good.

    A null text has no words. The distinct vote patterns, at most 3 to the number of rules, are all that
    reaches the driver. An empty table gives an empty table, and other columns are ignored.
    """
    votes = rule_votes()
    measured = docs.select(F.col(id_col).alias("id"), text_measures(text_col).alias("m")).select("id", "m.*")
    measured = cut_lineage(
        measured.withColumn("votes", F.concat_ws("", *(F.coalesce(v.cast("string"), F.lit("-")) for v in votes.values()))),
        "quality-measures",
    )
    counted = measured.groupBy("votes").count().collect()
    quality = F.lit(None).cast("double")
    if counted:
        patterns = np.array([[{"1": 1, "0": 0, "-": -1}[v] for v in r.votes] for r in counted])
        posterior = fit_accuracies(patterns, np.array([r["count"] for r in counted], float))
        table = docs.sparkSession.createDataFrame(
            [(r.votes, float(p)) for r, p in zip(counted, posterior)], "votes string, quality double"
        )
        measured = measured.join(F.broadcast(table), "votes")
        quality = F.col("quality")
    return measured.select(F.col("id").alias(id_col), *MEASURES, quality.alias("quality"))
