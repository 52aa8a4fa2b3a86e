import base64
import hashlib
import os
import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from trailsight.llm import archives, decontamination, near_duplicates, packing, placement, quality, queries, toxicity, wordpieces


def words(rng, n, alphabet="abcdefghij"):
    return " ".join("".join(rng.choices(alphabet, k=rng.randint(2, 7))) for _ in range(n))


def documents(spark, texts):
    return spark.createDataFrame([(i, t, "x", 1.5) for i, t in enumerate(texts)], "doc_id long, text string, score string, quality double")


# quality


def test_repeated_words_match_brute_force():
    rng = random.Random(1)
    for _ in range(200):
        text = [rng.choice([b"a", b"b", b"c"]) for _ in range(rng.randint(0, 40))]
        runs = Counter(tuple(text[i : i + 5]) for i in range(len(text) - 4))
        inside = {i + k for i in range(len(text) - 4) if runs[tuple(text[i : i + 5])] > 1 for k in range(5)}
        assert quality.repeated_words(text) == len(inside)


def test_measures():
    n_words, chars, symbols, dup_lines, *_ = quality.measure("é# b\n\n\nb c\nb c\n \t\n".encode())
    assert (n_words, chars, symbols, dup_lines) == (6, 7, 1, 1)


def test_quality_tells_prose_from_junk(spark):
    rng = random.Random(2)
    prose = [words(rng, 80) for _ in range(60)]
    junk = [" ".join(w.upper() + "!!###" for w in words(rng, 80).split()) for _ in range(12)]
    rows = quality.score_quality(documents(spark, [*prose, *junk, None, ""])).collect()
    score = {r.doc_id: r.quality for r in rows}
    assert len(score) == 74
    assert min(score[i] for i in range(60)) > 0.5 > max(score[i] for i in range(60, 72))
    assert quality.score_quality(documents(spark, [])).collect() == []


# toxicity


def test_toxicity_on_held_out_texts(spark):
    rng = random.Random(3)
    bad = ["horridword", "vileword", "nastyword"]  # invented stand-ins for insults
    texts, toxic = [], []
    for i in range(400):
        text = words(rng, 60, "abcd").split()
        toxic.append(i % 4 == 0)
        for _ in range(4 * toxic[-1]):
            text.insert(rng.randint(0, len(text)), rng.choice(bad))
        texts.append(" ".join(text))
    docs = documents(spark, [*texts, None, "", "a" * 50_000])
    labels = spark.createDataFrame([(i, int(t)) for i, t in enumerate(toxic[:300])] + [(0, None), (None, 1)], "doc_id long, toxic int")
    model = toxicity.fit_toxicity(docs, labels)
    rows = toxicity.score_toxicity(docs, model, score_col="p").orderBy("doc_id").collect()
    assert len(rows) == 403 and all(0 <= r.p <= 1 for r in rows)
    assert np.mean([(r.p >= 0.5) == t for r, t in zip(rows[300:400], toxic[300:])]) > 0.95
    assert toxicity.fit_toxicity(docs, labels.where("toxic = 0")) is None


def test_toxicity_is_learnt_from_whole_texts(spark):
    """Only the ends of long texts tell the classes apart."""
    rng = random.Random(10)
    texts = []
    for i in range(120):
        end = words(rng, 400, "abcd")
        texts.append(words(rng, 5000, "abcd") + " " + (end.replace(" ", " vileword nastyword ") if i % 2 else end))  # invented stand-ins for insults
    labels = spark.createDataFrame([(i, i % 2) for i in range(80)], "doc_id long, toxic int")
    docs = documents(spark, texts)
    rows = toxicity.score_toxicity(docs, toxicity.fit_toxicity(docs, labels), score_col="p").where("doc_id >= 80").collect()
    assert [r.doc_id for r in rows if (r.p >= 0.5) != (r.doc_id % 2 == 1)] == []



# token counts


def greedy(word, pieces, inner):
    n, at = 0, 0
    while at < len(word):
        known = pieces if at == 0 else inner
        size = next((k for k in range(len(word) - at, 0, -1) if word[at : at + k] in known), 0)
        if not size:
            return 1
        n, at = n + 1, at + size
    return n


def test_longest_match_equals_greedy_search():
    rng = random.Random(4)
    for _ in range(60):
        pick = lambda n: {"".join(rng.choices("abc", k=rng.randint(1, 5))) for _ in range(n)}
        pieces, inner = pick(12), pick(12)
        automaton = wordpieces.LongestMatch(pieces, inner)
        for _ in range(100):
            word = "".join(rng.choices("abc", k=rng.randint(0, 12)))
            assert automaton.count(word) == greedy(word, pieces, inner), (word, pieces, inner)


def test_token_count_of_odd_texts(spark):
    df = documents(spark, [None, "", "  ", "ab abc", "?"])
    counts = [r[0] for r in df.orderBy("doc_id").select(wordpieces.token_count("text", ["_a", "_ab"], ["b", "c"], start="_")).collect()]
    assert counts == [0, 0, 0, 3, 1]


# benchmark passages


def test_edit_distance_of_the_best_place():
    assert decontamination.best_match(b"kitten", b"a sitting cat") == (2, 8)
    assert decontamination.best_match(b"abc", b"xxabcxx") == (0, 5)


def test_passages_are_found_with_edits(spark):
    rng = random.Random(5)
    items = [words(rng, rng.randint(15, 60)) for _ in range(30)]
    texts = []
    for i, item in enumerate(items):
        inside = list(item)
        for _ in range(i % 4):
            inside[rng.randrange(len(inside))] = rng.choice(["", "z", "yy"])
        texts.append(words(rng, rng.randint(0, 300)) + " " + "".join(inside) + " " + words(rng, rng.randint(0, 30)))
    texts += [words(rng, 200) for _ in range(30)] + [None, "", items[0].upper().replace(" ", "\n")]
    bench = spark.createDataFrame([*enumerate(items), (98, None), (99, "short")], "item_id long, text string")
    found = decontamination.find_passages(documents(spark, texts), bench, block_bytes=2000).collect()
    assert sorted((r.doc_id, r.item_id) for r in found) == [*((i, i) for i in range(30)), (62, 0)]
    assert all(r.distance == 0 for r in found if r.doc_id % 4 == 0 and r.doc_id < 30)
    assert decontamination.find_passages(documents(spark, texts), bench.where("item_id > 90")).collect() == []


@pytest.mark.parametrize("size", [5, 20, 50, 60, 81, 120, 233, 900])
def test_passages_equal_brute_force(spark, size):
    """Items of any length, anywhere in a text, with edits up to the limit."""
    rng = random.Random(size)
    items = [words(rng, size)[:size].replace(" ", "_") for _ in range(12)]
    texts = []
    for i, item in enumerate(items):  # made up for the test: edits at random, or as far apart as they can be
        inside, edits = list(item), int(0.15 * size) * (i % 4) // 3
        for k in range(edits):
            at = (2 * k + 1) * size // (2 * edits) if i % 2 else rng.randrange(size)
            inside[at] = rng.choice(["", "z", item[at] + "y"])
        texts.append(words(rng, 30) + "".join(inside) + words(rng, 30))
    bench = spark.createDataFrame([*enumerate(items), (98, " \n")], "item_id long, text string")
    found = decontamination.find_passages(documents(spark, texts), bench).collect()
    best = {(i, j): decontamination.best_match(b.encode(), t.encode())[0] for i, t in enumerate(texts) for j, b in enumerate(items)}
    wanted = {pair for pair, distance in best.items() if distance <= int(0.15 * size)}
    assert {(r.doc_id, r.item_id) for r in found} == wanted and wanted >= {(i, i) for i in range(12)}


# archives


def test_archives_survive_record_marks_in_payloads(spark, tmp_path):
    fake = "WARC/1.1\r\nWARC-Type: response\r\nWARC-Record-ID: <urn:page:7>\r\nContent-Length: 60\r\n\r\nHTTP/1.1 200 OK\r\n\r\nx\r\n\r\n"
    html = ["<p>one</p>", fake, "é" * 3000, None, "", "<p>one</p>", "a" + fake * 40 + "WARC/1.1\r\n", "\r\n\r\n", *(f"page {i} " * 50 for i in range(60)), fake]
    pages = spark.createDataFrame([(i, f"http://a.example/{i} \r\nX: y", h) for i, h in enumerate(html)], "page_id long, url string, html string")
    path = str(tmp_path / "archives")
    archives.write_archives(pages.coalesce(2), path)
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "2000")  # records that span the parts of a file
    try:
        rows = {int(r.record): r for r in archives.index_archives(spark, path).collect()}
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)
    assert len(rows) == len(html)
    for i, h in enumerate(html):
        data = (h or "").encode()
        first = min(k for k, other in enumerate(html) if (other or "") == (h or ""))
        assert rows[i].digest == base64.b32encode(hashlib.sha1(data).digest()).decode(), i
        assert rows[i].kind == ("response" if first == i else "revisit")
        assert rows[i].refers == (None if first == i else str(first))
        assert rows[i].payload_bytes == (len(data) if first == i else 0)


def test_records_carry_the_headers_that_the_format_requires(spark, tmp_path):
    pages = spark.createDataFrame([(1, "http://a.example/1", "same"), (2, "http://a.example/2", "same"), (3, None, None)], "page_id long, url string, html string")
    archives.write_archives(pages, str(tmp_path / "a"), fetched=F.when(F.col("page_id") < 3, F.timestamp_seconds(F.lit(86400))))
    text = "".join(p.read_bytes().decode() for p in sorted((tmp_path / "a").glob("part-*")))
    heads = {h.split("urn:page:")[1][0]: h.split("\r\n\r\n")[0] for h in text.split(archives.MARK)[1:]}
    for head in heads.values():
        assert {"WARC-Type", "WARC-Record-ID", "WARC-Date", "Content-Length"} <= {line.split(":")[0] for line in head.split("\r\n")}
    assert "WARC-Date: 1970-01-02T00:00:00Z" in heads["1"] and "WARC-Date: 20" in heads["3"]
    assert [i for i, head in heads.items() if archives.SAME_PAYLOAD in head] == ["2"]

    lower = text.replace("Content-Length: ", "content-length:").replace("WARC-Type", "warc-type")  # as other tools may write them
    (tmp_path / "b").mkdir()
    (tmp_path / "b" / "one.warc").write_bytes(lower.encode())
    assert sorted(r.record for r in archives.index_archives(spark, str(tmp_path / "b")).collect()) == ["1", "2", "3"]


def test_no_pages_make_no_records(spark, tmp_path):
    archives.write_archives(spark.createDataFrame([], "page_id long, url string, html string"), str(tmp_path / "none"))
    assert archives.index_archives(spark, str(tmp_path / "none")).count() == 0


# packing


def test_packing_round_trip(spark):
    from tokenizers import Tokenizer

    rng = random.Random(6)
    texts = [words(rng, rng.randint(0, 400)) for _ in range(40)] + [None, "", "İ'S don't 12a¼ <|endoftext|>x y\x1cz ﬁ", "x" * 3000]
    path = os.path.join(os.environ["TOKENIZER_DIR"], packing.TOKENIZER)
    rows = packing.pack_documents(documents(spark, texts).repartition(3), path, length=64).orderBy("sequence_id", "offset").collect()
    ids = {}
    for r in sorted(rows, key=lambda r: (r.doc_id, r.start)):
        part = ids.setdefault(r.doc_id, [])
        assert r.start == len(part)
        part += np.frombuffer(r.ids, "<u4").tolist()
        assert len(r.ids) == 4 * r.length
    tokenizer = Tokenizer.from_file(path)
    assert all(ids[i] == tokenizer.encode(t or "", add_special_tokens=False).ids + [1] for i, t in enumerate(texts))
    filled = Counter()
    for r in rows:
        assert r.offset == filled[r.sequence_id]
        filled[r.sequence_id] += r.length
    assert sorted(filled) == list(range(len(filled))) and all(filled[s] == 64 for s in range(len(filled) - 1))


# placement


def test_slots_are_shared_evenly_and_stay():
    shards = [f"s{i}" for i in range(10)]
    full, less = placement.fill_slots(shards, 1009), placement.fill_slots(shards[:-1], 1009)
    assert set(Counter(full).values()) <= {100, 101}
    assert sum(a != b for a, b in zip(full, less) if a != 9) < 150
    with pytest.raises(ValueError):
        placement.fill_slots(shards, 1000)


def test_rows_with_equal_keys_share_a_shard(spark):
    df = spark.createDataFrame([(i % 50 or None, "a") for i in range(200)], "k int, _slot string")
    placed = placement.place_rows(df, ["a", "b", "c"], ["k"], 101)
    assert placed.count() == 200 and placed.columns == ["k", "_slot", "shard"]
    assert placed.groupBy("k").agg(F.countDistinct("shard").alias("n")).where("n != 1").count() == 0


def test_documents_are_placed_whole(spark, tmp_path):
    docs = documents(spark, ["a b", None, "c"])
    docs.write.parquet(str(tmp_path / "documents.parquet"))
    placed = queries.document_shards(spark, str(tmp_path))
    assert set(placed.columns) == {*docs.columns, "shard"}
    assert sorted(placed.select(docs.columns).collect()) == sorted(docs.collect())


# near duplicates


def test_signatures_estimate_weighted_similarity():
    rng = np.random.default_rng(7)
    shared, own = rng.integers(0, 2**63, 600, np.uint64), rng.integers(0, 2**63, 400, np.uint64)
    a, b = np.r_[shared, own[:200]], np.r_[shared, own[200:]]
    agree = np.mean(near_duplicates.signature(a.copy(), 2000) == near_duplicates.signature(b.copy(), 2000))
    assert abs(agree - 0.6) < 0.05


def test_classes_match_brute_force(spark):
    rng = random.Random(8)
    texts = []
    for _ in range(25):
        base = words(rng, 120).split()
        for k in range(4):
            copy = list(base)
            for _ in range(k):
                copy[rng.randrange(len(copy))] = "zz"
            texts.append(" ".join(copy))
    texts += [texts[0], None, "", "a b", "a b", "a c", " ".join(["x y"] * 300)]
    shingles = near_duplicates.Shingles()
    units = [set(shingles.weighted((t or "").encode()).tolist()) for t in texts]
    root = list(range(len(texts)))
    for i, a in enumerate(units):
        for j in range(i):
            if (texts[i] or "") == (texts[j] or "") or (a and len(a & units[j]) >= 0.8 * len(a | units[j])):
                old, new = max(root[i], root[j]), min(root[i], root[j])
                root = [new if r == old else r for r in root]
    rows = near_duplicates.near_duplicate_classes(documents(spark, texts)).collect()
    assert {r.doc_id: r.class_id for r in rows} == dict(enumerate(root))


def test_links_that_no_leader_has_are_found(spark):
    """Many texts lie around one, most pairs just under the threshold; some pairs besides are similar."""
    rng = random.Random(9)
    base = words(rng, 200).split()
    texts = []
    for _ in range(60):
        copy = list(base)
        for place in rng.sample(range(0, 200, 5), 7):
            copy[place] = words(rng, 1) + "q"
        near = list(copy)
        near[rng.randrange(200)] = "zz"
        texts += [" ".join(copy), " ".join(near[: rng.randint(185, 200)])]
    keyed = spark.createDataFrame([((i, 0), t) for i, t in enumerate(texts)], "text_key struct<a:bigint,b:int>, text string")
    every = spark.createDataFrame([((0, 0), (i, 0)) for i in range(1, len(texts))], "a struct<a:bigint,b:int>, b struct<a:bigint,b:int>")
    alone = keyed.select(F.col("text_key").alias("node"), F.col("text_key").alias("root"))
    pairs = near_duplicates.open_pairs(every, keyed, alone, 0.8)
    found = {(r.a.a, r.b.a) for r in near_duplicates.similar_pairs(pairs, keyed, 0.8).collect()}
    shingles = near_duplicates.Shingles()
    units = [set(shingles.weighted(t.encode()).tolist()) for t in texts]
    wanted = {(i, j) for j in range(len(texts)) for i in range(j) if len(units[i] & units[j]) >= 0.8 * len(units[i] | units[j])}
    assert found == wanted and len(wanted) >= 60
    assert pairs.count() < len(texts) ** 2 / 4


def test_long_chain_becomes_one_class(spark):
    links = spark.range(40).selectExpr("id as a", "id + 1 as b")
    assert {r.root for r in near_duplicates.connected_classes(links).collect()} == {0}
