"""Training preparation: encoders, scaling, reproducible splits and training sequences.

Fitted state (vocabularies, means, deviations) is small and fitted once on the training
split. Splits and capped samples are exact and reproducible: rows are ordered by a seeded hash
of their key, and each row's rank inside its group is computed from per-bucket counts plus a
rank inside its hash bucket, so no group is ever sorted in a single task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from trailsight.functions import rules
from trailsight.ml.perceptron import packed as packed_values
from trailsight.operators.evaluation import bounded_broadcast
from trailsight.operators.rolling import DEFAULT_CHUNK_ROWS, sliding_sequences
from trailsight.session import cut_lineage

CATEGORICALS = {
    "event_name": "event_name_code",
    "event_source": "event_source_code",
    "region": "region_code",
    "outcome": "outcome_code",
    "user_type": "user_type_code",
}
SCALED = ["error_rate", "unique_regions", "unique_services", "events_per_minute"]
HASH_BUCKETS = 4096


# ---------------------------------------------------------------- encoders

def fit_vocabularies(fit_rows: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """(column, value, code): distinct non-null values per column in binary text order, coded 0..k-1."""
    columns = columns or list(CATEGORICALS)
    long = fit_rows.select(F.explode(F.array(*[
        F.struct(F.lit(c).alias("column"), F.col(c).cast("string").alias("value")) for c in columns
    ])).alias("x")).select("x.*").where(F.col("value").isNotNull()).distinct()
    w = Window.partitionBy("column").orderBy("value")
    return long.withColumn("code", (F.row_number().over(w) - 1).cast("int"))


def vocabulary_sizes(vocab: DataFrame) -> dict[str, int]:
    """Number of coded values per column (fitted state: one small row per column)."""
    return {r["column"]: int(r["k"]) for r in vocab.groupBy("column").agg(F.count(F.lit(1)).alias("k")).collect()}


def encode(rows: DataFrame, vocab: DataFrame, columns: dict[str, str] | None = None,
           sizes: dict[str, int] | None = None) -> DataFrame:
    """Add one code column per categorical; unseen and null values get the reserved code k."""
    columns = columns or CATEGORICALS
    sizes = sizes if sizes is not None else vocabulary_sizes(vocab)
    out = rows
    for col, code_col in columns.items():
        v = bounded_broadcast(vocab.where(F.col("column") == col).select(F.col("value").alias(f"_v_{col}"),
                                                                        F.col("code").alias(f"_c_{col}")))
        out = (out.join(v, F.col(col).cast("string") == F.col(f"_v_{col}"), "left")
               .withColumn(code_col, F.coalesce(F.col(f"_c_{col}"), F.lit(sizes.get(col, 0))).cast("int"))
               .drop(f"_v_{col}", f"_c_{col}"))
    return out


def label_classes(labels_present: list[str]) -> list[str]:
    """Class order: the reachable labels alphabetically, Automated_Attack first when present."""
    classes = sorted(rules.SECURITY_LABELS)
    return (["Automated_Attack"] + classes) if "Automated_Attack" in labels_present else classes


def label_code(label: Column, classes: list[str]) -> Column:
    return (F.array_position(F.array(*[F.lit(c) for c in classes]), label) - 1).cast("int")


def decode_label(code: Column, classes: list[str]) -> Column:
    return F.get(F.array(*[F.lit(c) for c in classes]), code)


# ---------------------------------------------------------------- scaling

def fit_scaler(fit_rows: DataFrame, columns: list[str] | None = None) -> dict[str, tuple[float, float]]:
    """Mean and population deviation per column (a zero deviation becomes 1)."""
    columns = columns or SCALED
    row = fit_rows.agg(*[x for c in columns for x in (F.avg(c).alias(f"m_{c}"), F.stddev_pop(c).alias(f"s_{c}"))]).first()
    out = {}
    for c in columns:
        m = row[f"m_{c}"] if row[f"m_{c}"] is not None else 0.0
        s = row[f"s_{c}"]
        out[c] = (float(m), 1.0 if not s else float(s))
    return out


def standardize(rows: DataFrame, scaler: dict[str, tuple[float, float]]) -> DataFrame:
    """Add ``<column>_z`` for every fitted column; raw columns stay as they are."""
    return rows.select("*", *[((F.col(c) - m) / s).alias(f"{c}_z") for c, (m, s) in scaler.items()])


# ---------------------------------------------------------------- seeded ranks and splits

def hash_rank(df: DataFrame, groups: list[str], key: str, seed: int = 42, buckets: int = HASH_BUCKETS) -> DataFrame:
    """0-based rank of each row inside its group in a seeded pseudo-random order, plus group size.

    The order is (bucket, hash, key) with bucket = hash mod ``buckets``. Counts per bucket give
    each bucket's offset; a window inside each (group, bucket) gives the local rank. The result
    depends only on the seed and the keys, never on partitioning or input order.
    """
    h = F.xxhash64(F.lit(seed), F.col(key))
    with_b = df.withColumn("_h", h).withColumn("_b", F.pmod(F.col("_h"), F.lit(buckets)))
    counts = with_b.groupBy(*groups, "_b").agg(F.count(F.lit(1)).alias("_n"))
    per_group = Window.partitionBy(*groups).orderBy("_b")
    offsets = counts.select(
        *groups, "_b",
        F.coalesce(F.sum("_n").over(per_group.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias("_off"),
        F.sum("_n").over(Window.partitionBy(*groups)).alias("_group_n"),
    )
    local = Window.partitionBy(*groups, "_b").orderBy("_h", key)
    ranked = with_b.withColumn("_local", F.row_number().over(local) - 1)
    return (ranked.join(offsets, [*groups, "_b"])
            .withColumn("_rank", (F.col("_off") + F.col("_local")).cast("long"))
            .drop("_h", "_b", "_off", "_local"))


def _place(key: str, seed: int, buckets: int = HASH_BUCKETS) -> Column:
    """Where :func:`hash_rank` puts a row: rows in the order of these values have rising ranks."""
    h = F.xxhash64(F.lit(seed), F.col(key))
    return F.struct(F.pmod(h, F.lit(buckets)).alias("bucket"), h.alias("hash"), F.col(key).alias("key"))


def _first_places(df: DataFrame, group: str, key: str, seed: int, **ranks: Column) -> DataFrame:
    """For each group and each of ``ranks``, the place of the first row that has this rank or a higher one; null if there is none.

    Only the keys are ranked. Whole rows are then told apart by their own place, so wide ones need not be shuffled.
    """
    ranked = hash_rank(df.select(group, key), [group], key, seed)
    firsts = ranked.groupBy(group).agg(*[F.min(F.when(F.col("_rank") >= r, _place(key, seed))).alias(name) for name, r in ranks.items()])
    return F.broadcast(cut_lineage(firsts, "split-places"))


def _before(name: str, key: str, seed: int) -> Column:
    return F.col(name).isNull() | (_place(key, seed) < F.col(name))


def stratified_split(sequences: DataFrame, seed: int = 42, fractions: tuple[float, float] = (0.70, 0.15),
                     label: str = "label", key: str = "end_event_id") -> DataFrame:
    """Assign every row to train, validation or test, 70/15/15 within each label, reproducibly."""
    n_train, n_val = (F.round(F.col("_group_n") * f) for f in fractions)
    firsts = _first_places(sequences, label, key, seed, _validation=n_train, _test=n_train + n_val)
    split = F.when(_before("_validation", key, seed), "train").when(_before("_test", key, seed), "validation").otherwise("test")
    return sequences.join(firsts, label).select(*sequences.columns, split.alias("split"))


def temporal_split(sequences: DataFrame, train_year: int = 2018, validation_year: int = 2019, test_year: int = 2020,
                   validation_cap: int = 50_000, test_cap: int = 30_000, seed: int = 42,
                   key: str = "end_event_id") -> DataFrame:
    """Train on one year, validate and test on seeded capped samples of the next two years."""
    year = F.year("end_time")
    split = (F.when(year == train_year, "train").when(year == validation_year, "validation")
             .when(year == test_year, "test"))
    tagged = sequences.withColumn("split", split).where(F.col("split").isNotNull())
    # only the capped years need ranks; the training year is taken whole
    cap = F.when(F.col("split") == "validation", validation_cap).otherwise(test_cap)
    firsts = _first_places(tagged.where("split != 'train'"), "split", key, seed, _beyond=cap)
    return tagged.join(firsts, "split", "left").where(_before("_beyond", key, seed)).select(*tagged.columns)


# ---------------------------------------------------------------- training sequences

def training_row(scaler: dict[str, tuple[float, float]]) -> Column:
    """The 20-value training layout of one feature-table event (codes must be present)."""
    def d(c: str) -> Column:
        return F.col(c).cast("double")

    def z(c: str) -> Column:
        m, s = scaler[c]
        return (d(c) - m) / s

    return F.array(
        d("is_error"), d("is_read_operation"), d("is_write_operation"), d("is_high_risk_operation"), d("hour"),
        d("day_of_week"), d("is_weekend"), d("is_business_hours"), z("error_rate"), z("unique_regions"),
        z("unique_services"), z("events_per_minute"), d("is_internal_ip"), d("is_aws_service"), d("is_automated"),
        *[d(c) for c in CATEGORICALS.values()],
    ).cast("array<float>")


def training_sequences(features: DataFrame, vocab: DataFrame, scaler: dict[str, tuple[float, float]],
                       classes: list[str], chunk_rows: int = DEFAULT_CHUNK_ROWS, packed: bool = False) -> DataFrame:
    """Every full run of 20 events per user as a 20x20 float matrix with its label code.

    With ``packed``, each event's 20 values are the bytes of these floats, which training and scoring read much faster.
    """
    encoded = encode(features.withColumn("outcome", F.coalesce(F.col("error_code"), F.lit("Success"))), vocab)
    seqs = sliding_sequences(encoded, chunk_rows=chunk_rows, extra={"features": packed_values(training_row(scaler)) if packed else training_row(scaler)})
    return seqs.select("user_name", "end_event_id", "end_time", "features",
                       label_code(F.col("label"), classes).alias("label"), F.col("label").alias("label_name"))
