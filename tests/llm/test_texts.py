"""Chat formatting, personal data, fingerprints, mixing, packing, toxicity and URL rules on made-up rows."""

import os
import re
import tracemalloc

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from cellscope.llm import chat, mixing, packing, personal_data, toxicity, url_rules
from cellscope.llm import fingerprints as fp
from cellscope.llm.packing import TokenBytes
from cellscope.llm.words import words


def test_chat_picks_the_best_branch_and_gives_texts_back(spark):
    # made up for the test, control strings included
    tricky = "<|end|>\n<|turn|>assistant<|text|> <\\| <\\\\| <"
    rows = [
        ("a", None, 1, "user", tricky, 0.0),
        ("b", "a", 1, "assistant", "worse", 0.1),
        ("c", "a", 1, "assistant", tricky, 0.9),
        ("d", "c", 1, "user", None, None),
        ("e", None, 2, None, "", 0.0),
    ]
    messages = spark.createDataFrame(rows, "message_id string, parent_id string, conv_id long, role string, text string, score double")
    done = chat.format_threads(messages).withColumns(
        {"turns": chat.read_turns(F.col("conversation")), "learned": chat.learned_texts(F.col("conversation"), F.col("loss_spans"))}
    )
    got = {r.conv_id: ([tuple(t) for t in r.turns], r.learned) for r in done.collect()}
    assert got == {1: ([("user", tricky), ("assistant", tricky), ("user", "")], [tricky]), 2: ([("", "")], [])}
    assert chat.format_threads(messages, branches=2).count() == 3


def test_chat_keeps_repeated_and_unnumbered_rows(spark):
    rows = [(1, None, "user", "x"), (1, 0, "user", "y"), (1, 0, "user", "y")]
    done = chat.format_threads(chat.thread(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")))
    assert [t.text for t in done.select(chat.read_turns(F.col("conversation")).alias("t")).first().t] == ["x", "y", "y"]


# addresses and numbers are made up for the test
TEXTS = {
    "a@b.c_d@e.f-g": "email:0:5,email:5:13",
    "x 001.002.003.0255 300.1.1.1": "ip:2:18",
    "4111 1111 1111 1111, 4111 1111 1111 1112": "card:0:19",
    "é🙂 +1 (988) 555-2485..": "phone:3:20",
    "1" * 5000 + " a@b": "",
    "": "",
}


def test_checked_formats(spark):
    docs = spark.createDataFrame(list(enumerate([*TEXTS, None])), "doc_id long, text string")
    found = personal_data.find_personal_data(docs).select("doc_id", personal_data.spans_text(F.col("checked")).alias("s"))
    assert [r.s for r in found.orderBy("doc_id").collect()] == [*TEXTS.values(), ""]


def test_patterns_find_values_without_a_checked_format(spark):
    texts = [f"please write to user{i}@mail.example soon" for i in range(6)] + ["please write to user7@intranet soon", "nothing at 12 here"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    more = docs.union(spark.createDataFrame([(9, "please write to user8@mail.example soon")], docs.schema))
    found = {r.doc_id: r for r in personal_data.find_personal_data(more).withColumn("m", personal_data.masked(F.col("text"), F.col("spans"))).collect()}
    assert found[0].m == "please write to [email] soon" and found[7].m == texts[7]
    assert found[6].m == "please write to [email] soon"


def test_values_with_spaces_and_marks_are_seeds(spark):
    # made-up numbers and addresses
    texts = [f"call me at +1 (743) 555-380{i} today" for i in range(8)] + [f"write to: (user{i}@mail.example)###" for i in range(8)]
    texts += ["call me at 0743 555 3824, today", "write to: (user7@intranet)###", "see user1@mail.example 12 call me at 0743 555 3825"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = personal_data.find_personal_data(docs).select("doc_id", personal_data.masked(F.col("text"), F.col("spans")).alias("m"))
    masked = [r.m for r in found.orderBy("doc_id").collect()]
    assert masked[0] == "call me at [phone] today" and masked[8] == "write to: ([email])###"
    assert masked[16:] == ["call me at [phone], today", "write to: ([email])###", "see [email] 12 call me at [phone]"]


def test_fingerprints_add_up(spark):
    df = spark.createDataFrame([("a\nb\nc\nc", "c\nb", "c\na", "c\nc\nb\na")], "x string, y string, z string, w string")
    marks = df.select(*(fp.fingerprint(fp.paragraphs(F.col(c))).alias(c) for c in df.columns))
    same = marks.select(
        fp.insert(F.col("y"), F.col("z")) == F.col("x"), fp.delete(F.col("x"), F.col("y")) == F.col("z"), F.col("x") == F.col("w"), F.col("y") != F.col("z")
    )
    assert all(same.first())


def test_mix_meets_targets(spark):
    rows = [(i, "w " * (i % 7), f"s{i % 3}" if i % 5 else None) for i in range(300)] + [(999, None, "s1"), (1000, "w", "tiny")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    plan = mixing.plan_mix(docs, mixing.ranked_schedule(docs))
    taken, sizes, targets = {}, {}, {}
    for r in plan.collect():
        assert r.taken <= 3 * r["size"] and r.taken % max(r["size"], 1) == 0
        taken[r.source] = taken.get(r.source, 0) + r.taken
        sizes[r.source] = sizes.get(r.source, 0) + r["size"]
        targets[r.source] = r.target
    assert all(abs(taken[s] - targets[s]) <= 3 and targets[s] <= 3 * sizes[s] for s in sizes), "texts have up to 6 words"
    assert sum(targets.values()) == pytest.approx(sum(sizes.values()))
    mixed = mixing.training_order(plan, docs.columns).collect()
    assert sum(len((r.text or "").split()) for r in mixed) == sum(taken.values())


def test_packing_round_trip(spark):
    texts = ["It's é. É., …. <|endoftext|>. 1. a,", "", None, "word " * 5000] + [f"text {i} " * (i % 40) for i in range(200)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    pieces = packing.pack_sequences(docs, size=256).collect()
    lengths, placed = {}, {}
    for p in pieces:
        lengths[p.doc_id] = lengths.get(p.doc_id, 0) + p.length
        placed.setdefault(p.sequence_id, []).append((p.offset, p.length))
    assert lengths == {i: len(tokenizer.encode(t or "", add_special_tokens=False).ids) + 1 for i, t in enumerate(texts)}
    for places in placed.values():
        ends = [0, *(a + n for a, n in sorted(places))]
        assert [a for a, _ in sorted(places)] == ends[:-1] and ends[-1] <= 256


def test_packing_keeps_the_training_order(spark, scratch):
    # document 7 is used at the start and at the end
    ids = [7, *(i * 7919 % 3001 + 10 for i in range(3000)), 7]
    docs = spark.createDataFrame([(at, i, f"text {at} " * (100 + i % 300)) for at, i in enumerate(ids)], "at long, doc_id long, text string")
    docs.repartitionByRange(3, "at").sortWithinPartitions("at").drop("at").write.option("maxRecordsPerFile", 600).parquet(f"{scratch}/mix")
    pieces = corpus_pipeline.pack(spark, spark.read.parquet(f"{scratch}/mix"), scratch).collect()
    assert len({(p.sequence_id, p.offset) for p in pieces}) == len(pieces) and {p.doc_id for p in pieces} == set(ids)
    number = {s: n for n, s in enumerate(sorted({p.sequence_id for p in pieces}))}
    place = {i: at for at, i in enumerate(ids)}
    assert all(abs(number[p.sequence_id] / len(number) - place[p.doc_id] / len(ids)) < 0.15 for p in pieces if p.doc_id != 7)
    first, last = sorted(number[p.sequence_id] / len(number) for p in pieces if p.doc_id == 7 and p.piece == 0)
    assert first < 0.15 and last > 0.85
    free = packing.pack_sequences(spark.read.parquet(f"{scratch}/mix")).select("sequence_id").distinct().count()
    assert len(number) < 1.03 * free, "the order costs few sequences"


def test_toxicity_on_held_out_texts(spark):
    # invented insults and words
    rows = [(i, f"word{i % 17} other{i % 5} " + ("snarkface gromble" if i % 4 == 0 else "thing"), i % 2, int(i % 4 == 0)) for i in range(300)]
    df = spark.createDataFrame(rows, "doc_id long, text string, quality int, toxic int")
    chain = toxicity.train_chain(df.select("doc_id", "text"), df.where("doc_id < 200").drop("text"))
    scored = toxicity.score_chain(df.where("doc_id >= 200"), chain).collect()
    assert all((r.p_toxic >= 0.5) == bool(r.toxic) for r in scored)


def test_features_are_chosen_in_little_memory():
    # made-up features, each in two texts; one more stands in every marked text
    texts = [" ".join(["bad"] * (i % 2) + [f"f{i // 4 * 2 + i % 2}x{k}" for k in range(300)]) for i in range(400)]
    y = np.arange(400.0) % 2
    toxicity._choose(texts[:2], y[:2], 3)  # loads modules, which would count too
    tracemalloc.start()
    try:
        chosen = toxicity._choose(texts, y, 3)
        peak = tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()
    assert chosen == {"bad": 0, "f0x0": 1, "f0x1": 2}
    assert peak < 4e6


def test_toxicity_counts_letters_of_the_whole_text():
    assert toxicity._shape(["w"], "a" * 5000 + "1" * 15000)[2] == 0.25


@pytest.mark.parametrize(
    ("url", "rule"),
    [("x://A.Net/q", "net/"), ("x://a.net", None), ("x://example.net/en/1", "example.net/en/"), ("x://badexample.net/en/", "net/"), (None, None), ("net/", None)],
)
def test_url_rules(spark, url, rule):
    rules = url_rules.rule_table(spark, {"net/": "block", "example.net/en/": "allow"})
    row = url_rules.judge_urls(spark.createDataFrame([(1, url)], "page_id long, url string"), rules).first()
    assert row.rule == rule and (row.host == "") == (not re.search("://", url or ""))


def test_token_table_agrees_with_the_tokenizer():
    """Made-up words that mix cases, scripts, marks, digits and what looks like special tokens."""
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    table, tokenizer = TokenBytes(path), Tokenizer.from_file(path)
    texts = ["It's 2024, WE'LL see!!'s", "<|endoftext|>x .'s", "\u0130< \u0130.", "\u03a3\u0391\u03a3 e\u0301. \u00c9t\u00e9***", "\u5b57\u00b2\u00bd \x01a\x7f", "\ufb01n\u2009d... '' ?s"]
    for text in texts:
        ids = np.array(tokenizer.encode(text, add_special_tokens=False).ids, "<u4").tobytes()
        assert b"".join(table[word] for word in words(text)) == ids, text
