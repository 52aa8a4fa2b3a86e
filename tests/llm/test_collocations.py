import random
import re
from collections import Counter

from trailsight.llm.collocations import collocations, phrase_counts


def brute_force(rows, least, covered, top):
    """Phrases by counting every run of words."""
    counts, totals = {}, Counter()
    for lang, text in rows:
        lang = "und" if lang is None else lang
        folded = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split("[.,;:!?\n-\r]", folded):
            words = re.findall("[^ \t]+", piece)
            totals[lang] += len(words)
            for i in range(len(words)):
                for k in range(1, 6):
                    if i + k <= len(words):
                        counts.setdefault(lang, Counter())[tuple(words[i : i + k])] += 1
    result = []
    for lang, f in counts.items():
        n, found = totals[lang], []
        candidates = {p for p, a in f.items() if a >= least and len(p) > 1}
        for p in candidates:
            a = f[p]
            if any(p == q[i : i + len(p)] and 100 * f[q] >= covered * a for q in candidates if len(q) > len(p) for i in range(len(q) - len(p) + 1)):
                continue
            score, k = min((1000 * a * n // (f[p[:k]] * f[p[k:]]), k) for k in range(1, len(p)))
            found.append((-score, -a, " ".join(p).encode(), f[p[:k]], f[p[k:]]))
        for rank, (score, a, phrase, left, right) in enumerate(sorted(found)[:top], 1):
            result.append((lang, rank, phrase.decode(), -a, left, right, n, -score))
    return sorted(result)


def random_texts(seed, n):
    rng = random.Random(seed)
    words = ["a", "B", "b", "the", "Éa", "x\x01", "x", "of the", "new york city", "漢字"]
    for _ in range(n):
        yield rng.choice(["en", "de", None]), "".join(rng.choice(words) + rng.choice([" ", " ", " ", "\t ", ", ", "\n", "."]) for _ in range(rng.randint(0, 60)))


def test_phrases_match_brute_force(spark):
    rows = [*random_texts(1, 150), ("en", None), ("en", ""), ("fr", "once only"), *[("en", "same text here again")] * 9]
    docs = spark.createDataFrame([(lang, text, 1, "x") for lang, text in rows], "lang string, text string, n int, words string").repartition(5)
    for least, covered, top in [(8, 100, 2000), (5, 60, 2000), (8, 100, 7)]:
        got = collocations(docs, least=least, covered=covered, top=top)
        assert got.columns == ["lang", "rank", "phrase", "a", "l", "r", "n", "score"]
        assert sorted(tuple(r) for r in got.collect()) == brute_force(rows, least, covered, top)


def test_prefix_ranges_give_the_same_counts(spark):
    texts = spark.createDataFrame(list(random_texts(2, 80)), "lang string, text string").na.fill("und")
    whole, split = (sorted(map(str, phrase_counts(texts, least=5, range_rows=n).collect())) for n in (10**9, 20))
    assert len(whole) > 20 and whole == split


def test_no_texts(spark):
    assert collocations(spark.createDataFrame([], "lang string, text string")).collect() == []
