"""Turn raw documents into a training corpus: keep good ones, drop copies, repeats and test passages, mix sources."""

from __future__ import annotations

from collections.abc import Callable
from functools import wraps

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from statewright.llm import decontaminate, mixing, quality, queries, repeats, simhash
from statewright.session import materialize, work_folder

USED = ("doc_id", "text", "lang", "source", "n_chars")  # columns that stages read or change


def own_columns_kept(stage: Callable[..., DataFrame]) -> Callable[..., DataFrame]:
    """Hide the other columns of a stage's input behind names that no stage uses, and give them back after it.

    A column named like one that the stage adds to its result keeps its hidden name, ``own <name>``.
    """

    @wraps(stage)
    def run(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
        hidden = {f"own {c}": c for c in docs.columns if c not in USED}
        out = stage(spark, docs.withColumnsRenamed({c: name for name, c in hidden.items()}), sf_dir)
        return out.withColumnsRenamed({name: c for name, c in hidden.items() if c not in out.columns})

    return run


@own_columns_kept
def keep_good(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that the quality model rejects as junk."""
    judged = quality.judge(docs, queries.quality_judge(spark, docs, sf_dir))
    return judged.where("not rejected").select(*docs.columns)


@own_columns_kept
def keep_one_copy(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Of each group of near copies keep the row with the smallest id.

    Rows without an id come last.  Rows may repeat an id: the text then decides, and of rows
    with one id and one text a single one stays.
    """
    row = F.struct(F.col("doc_id").isNull().alias("last"), F.coalesce("doc_id", F.lit(0)).alias("id"), F.coalesce(F.xxhash64("text"), F.lit(0)).alias("text"))
    docs = docs.withColumn("row", row)
    groups = simhash.near_duplicates(docs, "row", shingle=3, distance=2)
    groups = materialize(spark, groups.groupBy("row", "component_id").agg(F.count(F.lit(1)).alias("times")), "copies")
    left = docs.join(groups.where("row <> component_id").select("row"), "row", "left_anti")
    repeated = groups.where("row = component_id and times > 1").select("row")
    if not repeated.isEmpty():
        once = left.join(repeated, "row", "left_semi").dropDuplicates(["row"])
        left = left.join(repeated, "row", "left_anti").unionByName(once)
    return left.drop("row")


@own_columns_kept
def cut_repeats(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cut passages of 50 bytes or more that an earlier document has; drop documents of which nothing is left."""
    left = repeats.remove_repeats(docs, 50)
    left = left.where("n_removed = 0 or n_removed < n_bytes")
    changed = {"text": F.col("kept_text"), "n_chars": F.length("kept_text").cast("long")}
    return left.select(*(F.when(F.col("n_removed") > 0, changed[c]).otherwise(F.col(c)).alias(c) if c in changed else c for c in docs.columns))


@own_columns_kept
def drop_test_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents with a twentieth or more of their words in passages of benchmark items."""
    found = decontaminate.find_items(docs, queries.table(spark, sf_dir, "benchmark"), window=13)
    return found.where(~queries.contaminated()).select(*docs.columns)


@own_columns_kept
def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Give every document its position in a mix of the sources."""
    return mixing.interleave(docs, mixing.tempered_weights(docs))


STAGES = [
    ("quality classifier", keep_good),
    ("near-duplicate removal", keep_one_copy),
    ("repeated passages", cut_repeats),
    ("benchmark decontamination", drop_test_passages),
    ("source mixing", mix_sources),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents under ``sf_dir``; each stage's result is stored before the next."""
    docs = queries.table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        path = work_folder(spark, name.replace(" ", "-"))
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
