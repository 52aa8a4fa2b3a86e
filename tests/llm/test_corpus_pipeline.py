"""Each stage of the corpus pipeline on texts made up for the tests: missing, repeated and odd rows, and columns named like the stage's own."""

import random

import pytest
from pyspark.sql import functions as F

import corpus_pipeline as corpus
from trailsight.sources.tables import load

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, score double, class_id string, text_key string, _document int, ids string"
STAGES = dict(corpus.STAGES)


def prose(seed, n=80):
    rng = random.Random(seed)
    return " ".join("".join(rng.choices("abcdefghij", k=rng.randint(2, 7))) for _ in range(n))


def frame(spark, texts):
    return spark.createDataFrame([(i, t, None, "s", 1, 0.5, "c", "k", 7, "x") for i, t in texts], SCHEMA).repartition(3)


@pytest.fixture(scope="module")
def docs(spark):
    same = prose(1)
    return frame(spark, [(1, same), (2, same), (2, same), (3, same + " zz"), (4, prose(2)), (5, None), (6, ""), (None, prose(3)), (8, prose(4, 30_000))])


def ids(df):
    return sorted((r.doc_id for r in df.select("doc_id").collect()), key=lambda i: (i is None, i))


@pytest.mark.parametrize("name", [name for name in STAGES if name != "packing"])
def test_stages_keep_columns_and_take_empty_tables(spark, small_dir, docs, name):
    out = STAGES[name](spark, docs.limit(0), small_dir)
    assert out.columns == docs.columns and out.count() == 0
    assert STAGES[name](spark, docs, small_dir).columns == docs.columns


def test_toxic_documents_go(spark, mid_dir):
    documents, labels = load(spark, mid_dir, "documents"), load(spark, mid_dir, "labels")
    kept = STAGES["toxicity"](spark, documents, mid_dir)
    known = {r.toxic: r.n for r in documents.join(labels, "doc_id").groupBy("toxic").agg(F.count("*").alias("n")).collect()}
    left = {r.toxic: r.n for r in kept.join(labels, "doc_id").groupBy("toxic").agg(F.count("*").alias("n")).collect()}
    assert left.get(1, 0) <= known[1] / 2 and left[0] >= 0.95 * known[0]


def test_one_document_of_each_class_stays(spark, small_dir, docs):
    kept = ids(STAGES["near duplicates"](spark, docs, small_dir))
    assert [i for i in kept if i in (1, 2, 3)] == [1] and {4, 8, None} <= set(kept)


def test_documents_with_benchmark_items_go(spark, small_dir):
    item = load(spark, small_dir, "benchmark").where("length(text) > 60").first().text
    docs = frame(spark, [(1, f"{prose(5)} {item} {prose(6)}"), (2, prose(7)), (2, item), (3, None), (None, item), (None, prose(8))])
    assert ids(STAGES["benchmark leaks"](spark, docs, small_dir)) == [2, 3, None]


def test_personal_data_is_replaced_and_rows_stay(spark, small_dir, docs):
    mail = frame(spark, [(1, "write to ann@mail.example now"), (1, "write to ann@mail.example now"), (2, None), (None, "")])
    rows = STAGES["personal data"](spark, mail, small_dir).collect()
    texts = [r.text for r in rows if r.doc_id == 1]
    assert len(rows) == 4 and len(texts) == 2 and len(set(texts)) == 1 and "ann@mail" not in texts[0] and texts[0].startswith("write to ")


def test_all_tokens_are_packed(spark, small_dir, docs):
    packed = STAGES["packing"](spark, docs, small_dir)
    assert STAGES["packing"](spark, docs.limit(0), small_dir).count() == 0
    rows = packed.groupBy("sequence_id").agg(F.sum("length").alias("n"), F.max(F.col("offset") + F.col("length")).alias("end")).collect()
    assert all(r.n == r.end <= 2048 for r in rows)
    assert {5, 6} <= set(ids(packed))
