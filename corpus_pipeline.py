"""Prepare documents for training: five stages, each on all that the one before kept.

Every stage takes (spark, docs, folder) and returns a DataFrame. :func:`run` writes each
result as Parquet in the shared checkpoint folder and hands it to the next. All but the
last return the columns of documents.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cellscope.llm import mixing, near_copies, packing, personal_data, toxicity
from cellscope.llm.stages import stage, with_place


def _aside(docs: DataFrame, *used: str) -> DataFrame:
    """``used`` columns of ``docs``, and the others in the struct ``rest``, where their names can't clash."""
    return docs.select(*used, F.struct(*(c for c in docs.columns if c not in used)).alias("rest"))


def _back(docs: DataFrame, columns: list[str]) -> DataFrame:
    """The ``columns`` that :func:`_aside` was given, with n_chars as the texts now are."""
    docs = docs.select(*(c if c in docs.columns and c != "rest" else F.col("rest")[c].alias(c) for c in columns))
    return docs.withColumn("n_chars", F.length("text").cast("long")).select(*columns)


def drop_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Reject documents that the classifier chain holds for toxic."""
    labels = spark.read.parquet(f"{folder.rstrip('/')}/labels.parquet")
    scored = toxicity.score_chain(docs, toxicity.train_chain(docs, labels))
    return scored.where(F.col("p_toxic") < 0.5).select(*docs.columns)


def drop_near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document, the one with the smallest doc_id, of each group of near copies."""
    groups = near_copies.near_copies(docs)
    return docs.join(groups.where("doc_id <> component_id").select("doc_id"), "doc_id", "left_anti").select(*docs.columns)


def mask_personal_data(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Replace personal data by its kind in brackets."""
    found = personal_data.find_personal_data(_aside(docs, "doc_id", "text"))
    text = personal_data.masked(F.col("text"), F.col("spans")).alias("text")
    return _back(found.select("doc_id", text, "rest"), docs.columns)


def mix_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Take documents by source weight and put them in training order; some are used again."""
    plan = mixing.plan_mix(_aside(docs, "doc_id", "text", "source"), mixing.ranked_schedule(docs))
    return _back(mixing.training_order(plan, ["doc_id", "text", "source", "rest"]), docs.columns)


def pack(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Tokenize the mix and place it in training sequences, numbered in training order."""
    return packing.pack_sequences(with_place(docs), in_order=True)


STAGES = [
    ("toxicity", drop_toxic),
    ("near copies", drop_near_copies),
    ("personal data", mask_personal_data),
    ("source mix", mix_sources),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of ``sf_dir``; returns the packed pieces."""
    docs = spark.read.parquet(f"{sf_dir.rstrip('/')}/documents.parquet")
    for name, apply in STAGES:
        docs = stage(apply(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
