import hashlib
import random

from trailsight.llm.repeats import remove_repeats


def brute_force(texts, size):
    """Removed positions of each text, by comparing every window with every other."""
    seen = {}
    for i, t in enumerate(texts):
        for s in range(len(t) - size + 1):
            seen.setdefault(t[s : s + size], []).append((i, s))
    gone = [set() for _ in texts]
    for places in seen.values():
        if len(places) > 1:
            for i, s in places:
                gone[i].update(range(s, s + size))
    return gone


def check(spark, texts, size, **options):
    df = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(3)
    rows = {r.doc_id: r for r in remove_repeats(df, min_bytes=size, **options).collect()}
    data = [(t or "").encode() for t in texts]
    assert len(rows) == len(texts)
    for i, gone in enumerate(brute_force(data, size)):
        kept = bytes(b for k, b in enumerate(data[i]) if k not in gone)
        assert hashlib.sha256(rows[i].kept).digest() == hashlib.sha256(kept).digest(), i
        assert rows[i].n_bytes == len(data[i])
        assert rows[i].n_spans == sum(k - 1 not in gone for k in gone)


def test_matches_brute_force_on_random_recombined_texts(spark):
    rng = random.Random(5)
    word = lambda: "".join(rng.choices("abcdeé ", k=rng.randint(20, 90)))
    pool = [word() for _ in range(12)]
    texts = ["".join(rng.choice(pool) if rng.random() < 0.5 else word() for _ in range(rng.randint(1, 9))) for _ in range(60)]
    texts += [None, "", "short", texts[0], texts[0], "x" * 300, "x" * 31, "ab" * 100, pool[0] * 5]
    check(spark, texts, 32)


def test_passage_shared_by_many_documents(spark):
    rng = random.Random(6)
    word = lambda k: "".join(rng.choices("abcdefgh", k=k))
    passage = word(60)
    texts = [word(rng.randint(0, 50)) + passage[rng.randint(0, 9) :] + word(rng.randint(0, 50)) for _ in range(700)]
    check(spark, texts, 48)


def test_empty_table(spark):
    df = spark.createDataFrame([], "doc_id long, text string, doc string, core int")
    assert remove_repeats(df).collect() == []
