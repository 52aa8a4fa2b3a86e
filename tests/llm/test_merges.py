import os
import random

import pytest
import sentencepiece

from trailsight.llm.merges import MergeEncoder, encode_documents

PIECES = ["a", "ab", "the", " ", "  ", "\n", "\t", "▁", "é", "漢", "😀", "\0", "aaaa", "1", "22", "%%", "==", "ing", "ation", "\r\n", "ﬁ", "0" * 40]


@pytest.fixture(scope="module")
def model_file():
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


@pytest.fixture(scope="module")
def encoder(model_file):
    with open(model_file, "rb") as f:
        return MergeEncoder(f.read())


def test_ids_equal_the_models_own(encoder):
    rng = random.Random(1)
    for _ in range(3000):
        text = "".join(rng.choice(PIECES) for _ in range(rng.randint(0, 30)))
        ids, listed = encoder.encode(text)
        assert ids == encoder.model.encode(text) and listed == ",".join(map(str, ids))


@pytest.mark.parametrize("text", ["a" * 50_000, "ab" * 30_000, " " * 20_001, "aabab" * 9000, "=" * 10_001 + "x"])
def test_long_words(encoder, text):
    assert encoder.encode(text)[0] == encoder.model.encode(text)


def test_forgetting_words_changes_nothing(model_file):
    with open(model_file, "rb") as f:
        encoder = MergeEncoder(f.read(), remember=3)
    for text in ("one two three four five", "six one two", "two"):
        assert encoder.encode(text)[0] == encoder.model.encode(text)


def test_documents(spark, model_file):
    texts = [None, "", "Some text.", "Some text.", "  spaced  \n out ", "漢字 😀"]
    docs = spark.createDataFrame([(i, t, "x", 3) for i, t in enumerate(texts)], "doc_id long, text string, ids string, id int")
    model = sentencepiece.SentencePieceProcessor(model_file=model_file)
    rows = encode_documents(docs, model_file).orderBy("doc_id").collect()
    assert [r.ids for r in rows] == [model.encode(t or "") for t in texts]
    assert [r.decoded for r in rows] == [model.decode(r.ids) for r in rows] == [t or "" for t in texts]
    assert encode_documents(docs.limit(0), model_file).collect() == []
