"""Named queries of this package over a folder of tables."""

from __future__ import annotations

import os

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from statewright.llm import decontaminate, divergence, langid, lm, mixing, phrases, pieces, quality, repeats, simhash, toxicity, vectors


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with its SimHash fingerprint and the smallest document id of its group of near copies."""
    return simhash.near_duplicates(table(spark, folder, "documents"), "doc_id", "text", shingle=3, distance=2)


def benchmark_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with the words it shares with benchmark items in runs of 13 words.

    A document counts as contaminated if at least a twentieth of its words are hit.
    """
    found = decontaminate.find_items(
        table(spark, folder, "documents"), table(spark, folder, "benchmark"), window=13, slack=2, keep=["doc_id"]
    )
    return found.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join(F.array_sort("items"), ","), 256).alias("items_sha256"),
        contaminated().alias("contaminated"),
        "near_items",
    )


def contaminated():
    """Whether at least a twentieth of a document's words, and one at least, are inside matches."""
    return (F.col("n_hit") > 0) & (20 * F.col("n_hit") >= F.col("n_words"))


def held_out(folds: int, fold: int):
    """Whether a document belongs to one of ``folds`` parts that a hash of its id makes."""
    return F.crc32(F.col("doc_id").cast("string")) % folds == fold


def language_model_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Log probability of every document under a trigram model of six sevenths of them."""
    docs = table(spark, folder, "documents")
    apart = held_out(7, 2)
    scored = lm.score(docs.select("doc_id", "text"), lm.train(docs.where(~apart).select("text")), keep=["doc_id"])
    return scored.select("doc_id", apart.alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """How much of every document is left without passages of 50 bytes or more that an earlier document has."""
    return repeats.remove_repeats(table(spark, folder, "documents"), 50, keep=["doc_id"], with_text=False)


def quality_judge(spark: SparkSession, docs: DataFrame, folder: str) -> quality.Judge:
    """Fit the quality model and its limits to all documents labelled as good."""
    return quality.fit_labelled(docs, table(spark, folder, "labels"))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Perplexity of every document under a model of good texts, and whether it is rejected as junk."""
    docs = table(spark, folder, "documents")
    return quality.judge(docs, quality_judge(spark, docs, folder), keep=["doc_id", "lang"])


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Predicted language of every document, learned from three quarters of those with a known one."""
    docs = table(spark, folder, "documents")
    apart = held_out(4, 2)
    model = langid.train(docs.where(~apart))
    found = langid.identify(docs.select("doc_id", "text"), model, keep=["doc_id"])
    return found.select("doc_id", apart.alias("held_out"), "lang_pred", "score", "ambiguous")


def mixed_sources(spark: SparkSession, folder: str) -> DataFrame:
    """All documents with their place in a mix that favours small sources over their share."""
    docs = table(spark, folder, "documents")
    return mixing.interleave(docs, mixing.tempered_weights(docs))


def near_duplicate_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Every embedding with its number of near copies and the smallest id of its group."""
    return vectors.near_duplicates(table(spark, folder, "embeddings"), threshold=0.9)


def toxic_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Chance that every document is toxic, learned from at most 3,000 labelled ones outside one fifth."""
    docs, labels = table(spark, folder, "documents"), table(spark, folder, "labels")
    apart = held_out(5, 0)
    known = labels.where(~apart)
    sample = toxicity.labelled_sample(docs, known, size=3_000).toPandas()
    rate = known.agg(F.avg("toxic")).first()[0]
    model = toxicity.fit(sample["text"].tolist(), sample["toxic"].to_numpy(np.int64), 0.5 if rate is None else rate)
    found = toxicity.detect(docs.select("doc_id", "text"), model, keep=["doc_id"])
    return found.select("doc_id", apart.alias("held_out"), "score", "predicted")


def tokenized_documents(spark: SparkSession, folder: str, model_file: str | None = None) -> DataFrame:
    """Digests of every document's SentencePiece ids and of the text they decode to.

    ``model_file`` defaults to the 32,000-piece vocabulary in the folder that TOKENIZER_DIR names.
    """
    model_file = model_file or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    found = pieces.tokenize(table(spark, folder, "documents"), model_file, keep=["doc_id"])
    ids = F.concat_ws(",", F.col("ids").cast("array<string>"))
    return found.select("doc_id", "n_tokens", F.sha2(ids, 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"), "agrees")


def source_divergence(spark: SparkSession, folder: str) -> DataFrame:
    """How far the sources of each language differ in their words, and the words each one overuses most."""
    return divergence.audit(table(spark, folder, "documents"), least_docs=3, top=200)


def collocations(spark: SparkSession, folder: str) -> DataFrame:
    """The 2,000 phrases of each language whose words keep together most."""
    return phrases.collocations(table(spark, folder, "documents"), least=100, top=2000)
