"""A training corpus from raw documents: filtered, deduplicated, decontaminated, pseudonymized and packed.

Each stage takes the documents that the stage before it kept, and writes its result before the next begins.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trailsight.llm import decontamination, near_duplicates, packing, pseudonyms, toxicity
from trailsight.llm.columns import content_key, unused_name
from trailsight.llm.queries import OPEN_KEY, tokenizer_file
from trailsight.session import cut_lineage
from trailsight.sources.tables import load


def drop_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that are more likely toxic than not go."""
    model = toxicity.fit_toxicity(docs, load(spark, data_dir, "labels"))
    score = unused_name(docs, "_score")
    return toxicity.score_toxicity(docs, model, score_col=score).where(F.col(score) < 0.5).drop(score)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Of each class of near duplicates, the document with the smallest id stays."""
    classes = near_duplicates.near_duplicate_classes(docs)
    kept = classes.where(F.col("keep") & F.col("doc_id").eqNullSafe(F.col("class_id"))).select("doc_id", "text_key").distinct()
    key = unused_name(docs, "_text_key")
    keyed = docs.withColumn(key, content_key(F.coalesce("text", F.lit(""))))
    same = keyed["doc_id"].eqNullSafe(kept["doc_id"]) & (keyed[key] == kept["text_key"])
    return keyed.join(kept, same, "left_semi").dropDuplicates(["doc_id", key]).drop(key)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that hold a benchmark item go."""
    key = unused_name(docs, "_document")  # ids can be null or repeated
    keyed = docs.withColumn(key, content_key("doc_id", "text"))
    found = decontamination.find_passages(keyed, load(spark, data_dir, "benchmark"), id_col=key)
    return keyed.join(cut_lineage(found.select(key).distinct(), "leaks"), key, "left_anti").select(docs.columns)


def replace_personal_data(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Personal data gives way to pseudonyms."""
    return pseudonyms.pseudonymize(docs, OPEN_KEY)


def pack(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Token ids in sequences of 2,048."""
    return packing.pack_documents(docs, tokenizer_file(packing.TOKENIZER))


STAGES = [
    ("toxicity", drop_toxic),
    ("near duplicates", drop_near_duplicates),
    ("benchmark leaks", drop_benchmark_leaks),
    ("personal data", replace_personal_data),
    ("packing", pack),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """The packed sequences of all documents that the stages keep."""
    docs = load(spark, data_dir, "documents")
    for name, stage in STAGES:
        docs = cut_lineage(stage(spark, docs, data_dir), name.replace(" ", "-"))
    return docs
