"""Jobs over the tables of a data folder: each applies one corpus operator to a whole table."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trailsight.llm import (
    archives,
    collocations,
    decontamination,
    merges,
    near_duplicates,
    packing,
    placement,
    pseudonyms,
    quality,
    repeats,
    toxicity,
    wordpieces,
)
from trailsight.session import fresh_dir
from trailsight.sources.tables import load

#: Key of the pseudonyms where a job gets none; results under it can be compared, but are not secret.
OPEN_KEY = "open-data"
#: Probability of being good from which a document is kept.
LEAST_QUALITY = 0.8
SHARDS = [f"shard-{i:03d}" for i in range(64)]


def tokenizer_file(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of each document repeats in strings of 400 bytes, and the digest of the rest."""
    rest = repeats.remove_repeats(load(spark, data_dir, "documents"), min_bytes=400)
    removed = (F.col("n_bytes") - F.octet_length("kept")).alias("n_removed")
    return rest.select("doc_id", "n_bytes", removed, "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measures of each document, and whether it is good enough to keep."""
    scored = quality.score_quality(load(spark, data_dir, "documents"))
    failed = (F.col("n_words") < 10) | (100 * F.col("n_repeat_words") > 20 * F.col("n_words"))
    return scored.select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", failed.alias("base_failed"),
        (~failed & (F.col("quality") >= LEAST_QUALITY)).alias("kept"), "quality",
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """A toxicity score for each document, learnt from four fifths of the labels."""
    docs = load(spark, data_dir, "documents")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")), F.lit(0)) % 5 == 0
    model = toxicity.fit_toxicity(docs, load(spark, data_dir, "labels").where(~held_out))
    scored = toxicity.score_toxicity(docs.select("doc_id", "text"), model)
    return scored.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The number of word pieces in each document."""
    pieces, inner = wordpieces.read_pieces(tokenizer_file("piece_bpe_32k.model"))
    return load(spark, data_dir, "documents").select("doc_id", wordpieces.token_count("text", pieces, inner).alias("n_tokens"))


def benchmark_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where benchmark items lie in documents, with their edit distance."""
    return decontamination.find_passages(load(spark, data_dir, "documents"), load(spark, data_dir, "benchmark"))


def pseudonymized_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents with personal data replaced, and how many values were."""
    return pseudonyms.pseudonymize(load(spark, data_dir, "documents"), OPEN_KEY, count_col="n_replaced")


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages to WARC archives, read these back, and say how each page is stored."""
    path = fresh_dir(spark, "archives")
    archives.write_archives(load(spark, data_dir, "pages"), path)
    records = archives.index_archives(spark, path)
    stored = records.where("kind = 'response'").select(F.col("record").alias("refers"), "digest", F.col("payload_bytes").alias("stored_bytes")).distinct()
    return records.join(stored, ["refers", "digest"], "left").select(
        F.col("record").cast("long").alias("page_id"), F.coalesce("stored_bytes", "payload_bytes").alias("payload_bytes"),
        F.col("digest").alias("payload_digest"), F.col("kind").alias("record_type"), F.col("refers").cast("long").alias("refers_to"),
    )


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where each piece of each document lies in training sequences of 2,048 tokens."""
    pieces = packing.pack_documents(load(spark, data_dir, "documents"), tokenizer_file(packing.TOKENIZER))
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents, each with its shard."""
    return placement.place_rows(load(spark, data_dir, "documents"), SHARDS, ["doc_id"])


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The class of near duplicates that each document belongs to."""
    return near_duplicates.near_duplicate_classes(load(spark, data_dir, "documents")).select("doc_id", "class_id")


def frequent_phrases(spark: SparkSession, data_dir: str) -> DataFrame:
    """The phrases of each language whose words occur together most beyond chance."""
    return collocations.collocations(load(spark, data_dir, "documents"))


def encoded_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Digests of each document's token ids and of the text that they decode to."""
    encoded = merges.encode_documents(load(spark, data_dir, "documents"), tokenizer_file("piece_bpe_32k.model"), digests=True)
    return encoded.withColumnsRenamed({"ids": "ids_sha256", "decoded": "decoded_sha256"})
