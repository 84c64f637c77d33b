"""Each operator over the tables of a folder, with its production parameters."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from . import infilling, main_text, mixing, near_vectors, packing, personal_data, repeated_spans, toxicity, url_rules

#: Hosts, with the start of a path, that a crawl leaves out or keeps.
URL_RULES = {"net/": "block", "example.net/en/": "allow", "example.com/de/": "block", "org/fr/": "allow"}


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def mixed_sources(spark: SparkSession, folder: str) -> DataFrame:
    """What a mix of all words with source weights 1, 2, 3 takes of each document, in training order."""
    docs = _table(spark, folder, "documents").select("doc_id", "text", "source")
    plan = mixing.plan_mix(docs, mixing.ranked_schedule(docs))
    columns = ["doc_id", "size", "source_size", "target", "taken", F.col("takes").alias("positions")]
    return plan.select(*columns).orderBy(F.get("positions", F.lit(0)).asc_nulls_last(), "doc_id")


def documents_without_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """Remove every word in a sequence of 35 words that occurs more than once in the documents."""
    kept = repeated_spans.remove_repeated_spans(_table(spark, folder, "documents"), window=35)
    return kept.select("doc_id", "n_words", "n_removed", F.sha2(F.coalesce("kept", F.lit("")), 256).alias("kept_sha256"))


def judged_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Allow or block each page by the host and path of its URL."""
    return url_rules.judge_urls(_table(spark, folder, "pages"), url_rules.rule_table(spark, URL_RULES))


def _count(rank: int) -> Column:
    return F.size(F.filter("checked", lambda s: s["rank"] == rank)).cast("long")


def document_personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Count and locate personal data in each document."""
    found = personal_data.find_personal_data(_table(spark, folder, "documents").select("doc_id", "text"))
    counts = [_count(rank).alias(f"n_{kind}") for rank, kind in enumerate(personal_data.KINDS)]
    return found.select("doc_id", *counts, F.sha2(personal_data.spans_text(F.col("checked")), 256).alias("base_sha256"), personal_data.spans_text(F.col("spans")).alias("spans"))


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Tokenize all documents and pack them into sequences of 2048 tokens."""
    return packing.pack_sequences(_table(spark, folder, "documents"))


def toxic_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The toxicity of each document by a classifier chain trained on the labelled ones."""
    docs = _table(spark, folder, "documents").select("doc_id", "text")
    scored = toxicity.score_chain(docs, toxicity.train_chain(docs, _table(spark, folder, "labels")))
    return scored.select("doc_id", "p_quality", "p_toxic", (F.col("p_toxic") >= 0.5).alias("toxic"))


def embedding_near_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Group embeddings whose cosine is 0.9 or more."""
    return near_vectors.near_vectors(_table(spark, folder, "embeddings"), cosine=0.9)


def infilling_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Reorder half of the documents for infilling, and rebuild each text from the result."""
    done = infilling.restore_middle(infilling.fill_in_middle(_table(spark, folder, "documents").select("doc_id", "text")))
    digests = [F.sha2(c, 256).alias(f"{c}_sha256") for c in ("output", "restored")]
    return done.select("doc_id", "n", "form", "prefix_chars", "middle_chars", *digests)


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Extract the main text of each page."""
    return main_text.extract_main_text(_table(spark, folder, "pages")).withColumn("n_chars", F.length("text").cast("long"))
