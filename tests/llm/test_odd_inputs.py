"""Circles, clashing column names, missing labels and empty tables, and the pipeline as a whole, on made-up rows."""

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from cellscope.llm import chat, mixing, near_vectors, toxicity, url_rules

DOCS = "doc_id long, text string, lang string, source string, n_chars long"


def test_chat_leaves_out_circles_and_answers_to_them(spark):
    # made-up messages: a and b answer each other, c and d follow from them
    links = [("a", "b"), ("b", "a"), ("c", "a"), ("d", "c"), ("e", "e"), ("f", None), *((f"g{i}", f"g{i - 1}" if i else "f") for i in range(9))]
    rows = [(m, p, 1, "user", m, 0.0) for m, p in links]
    done = chat.format_threads(spark.createDataFrame(rows, "message_id string, parent_id string, conv_id long, role string, text string, score double"), branches=9)
    assert [[t.text for t in r.t] for r in done.select(chat.read_turns(F.col("conversation")).alias("t")).collect()] == [["f", *(f"g{i}" for i in range(9))]]


def test_url_rule_ends_with_its_host(spark):
    urls = ["x://example.com", "x://a.example.com/b", "x://example.com.evil/", "x://example.community", "x://example.com?q"]
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    judged = url_rules.judge_urls(pages, url_rules.rule_table(spark, {"example.com": "block"}))
    assert {r.page_id for r in judged.where("verdict = 'block'").collect()} == {0, 1, 4}
    with pytest.raises(ValueError):
        url_rules.rule_table(spark, {"/": "block"})


def test_without_labels_nothing_is_toxic(spark):
    docs = spark.createDataFrame([(1, "some words"), (2, None)], "doc_id long, text string")
    chain = toxicity.train_chain(docs, spark.createDataFrame([], "doc_id long, quality int, toxic int"))
    assert all(r.p_toxic < 0.01 for r in toxicity.score_chain(docs, chain).collect())


def test_unseen_predictions_know_nothing_of_their_own_label():
    # each word occurs in two texts of one fold only, so no other fold can tell its label
    texts = [f"w{i % 4}x{i // 8}" for i in range(64)]
    import numpy as np

    y = np.array([i // 8 % 2 for i in range(64)], float)
    unseen = toxicity._unseen(texts, y, np.zeros((64, 4)), np.zeros((64, 0)), 400, 4)
    assert np.abs(unseen - 0.5).max() < 0.1


def test_columns_with_clashing_names_come_back(spark):
    names = ["range", "place", "key", "start", "first", "last", "weight", "more", "checked", "spans", "size", "takes", "rest", "v"]
    values = [F.lit(f"own {n}").alias(n) for n in names]
    docs = spark.createDataFrame([(i, f"write to user{i}@mail.example", "en", f"s{i % 2}", 0) for i in range(20)], DOCS).select("*", *values)
    for stage in (corpus_pipeline.mask_personal_data, corpus_pipeline.mix_sources):
        out = stage(spark, docs, "")
        assert out.columns == docs.columns
        assert [tuple(r) for r in out.select(*names).distinct().collect()] == [tuple(f"own {n}" for n in names)]
    plan = mixing.plan_mix(docs, mixing.ranked_schedule(docs))
    assert plan.where("range = 'own range' and first = 'own first' and size = 3").count() == 20


def test_pipeline_on_a_few_documents(spark, scratch):
    # invented words and addresses; every fourth text holds an insult
    def text(i):
        body = " ".join(f"w{i * 31 + k}" for k in range(40))
        return body + (" snarkface gromble" if i % 4 == 0 else f" write to user{i}@mail.example now")

    rows = [(i, text(i), "en", f"s{i % 3}", len(text(i))) for i in range(60)]
    rows += [(100, text(1), "en", "s1", 0), (101, None, "en", None, 0), (102, "", "en", "s0", 0)]
    spark.createDataFrame(rows, DOCS).write.parquet(f"{scratch}/documents.parquet")
    labels = [(i, i % 2, int(i % 4 == 0)) for i in range(60)]
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{scratch}/labels.parquet")
    packed = corpus_pipeline.run(spark, scratch)
    ids = {r.doc_id for r in packed.collect()}
    assert not ids & {*range(0, 60, 4), 100}, "toxic texts and the copy are gone"
    assert len(ids & {i for i in range(60) if i % 4}) >= 20, "clean texts that the mix uses stay"
