"""Main text, infilling and spelling variants on small made-up rows, against plain Python."""

import random
import re
from collections import defaultdict
from itertools import accumulate

import pytest

from cellscope.llm.infilling import fill_in_middle, restore_middle
from cellscope.llm.main_text import extract_main_text, text_blocks, train_block_tree
from cellscope.llm.spellings import spelling_variants, word_counts

LONG = "The ferry leaves the old harbour at seven and comes back after the last train has gone"

#: Made-up pages and their main text.
PAGES = {
    f"<body><header><h1>Site</h1><ul><li><a href=/>Home<li><a href=/n>News</a></ul></header><article class='post-body'><header><h1>Boats &amp; trains</h1></header>"
    f"<p>{LONG}.<p>Really?<br>Yes.<ul class='share-links'><li><a>Share</a></ul></article>"
    f"<section id=comments><article><p>{LONG}, says a reader.</p></article></section><footer>All rights reserved</footer>": f"Boats & trains\n{LONG}.\nReally? Yes.",
    f'<div class="siteNav"><a href="a">One</a> <a href="b">Two</a></div><div class="cookie-notice">{LONG}</div><div><h2>Title</h2><p title="a > b">{LONG}&nbsp;&#8212; <b>{LONG}</b></p>'
    f'<script>if (a < b) write("<p>{LONG}</p>")</script><form><label>{LONG}</label><input></form><p>{LONG}</p></div><aside>{LONG}</aside>': f"Title\n{LONG} — {LONG}\n{LONG}",
    f"<style>p{{}}</style><!-- {LONG} --> {LONG} \n\t 1 < 2": f"{LONG} 1 < 2",
    f"<article><p>{LONG}</p><!-- never closed <p>{LONG}</p>": LONG,
    f"<article><p>{LONG}</p><script>never closed": LONG,
    "": "",
    "<p></p>": "",
}


def test_main_text_of_made_up_pages(spark):
    rows = [(i, "u", html, "x") for i, html in enumerate([*PAGES, None])] + [(0, "u", next(iter(PAGES)), "y")]
    got = [(r.page_id, r.text) for r in extract_main_text(spark.createDataFrame(rows, "page_id long, url string, html string, text string")).collect()]
    want = [*enumerate([*PAGES.values(), ""]), (0, next(iter(PAGES.values())))]
    assert sorted(got) == sorted(want)


def test_labelled_blocks_are_learned():
    assert isinstance(train_block_tree(), tuple)


def test_unclosed_markup_is_read_once():
    for piece in ("<!--", "<a b='", '<p class="', "<script>", "</", "<div>", "</div>", "<"):
        text_blocks(piece * 100_000)


UNIT = re.compile(r"[\x20\x09-\x0D]*[^\x20\x09-\x0D]+|[\x20\x09-\x0D]+")


def test_infilling_moves_whole_units_and_can_be_undone(spark):
    rng = random.Random(5)
    texts = [None, "", " ", "one", " \n two  ", "<P> in the text", "<S", "a<", "äö \U0001f600 x", "long " * 200_000]
    texts += ["".join(rng.choice("ab<P>é \n\t") for _ in range(rng.randrange(40))) for _ in range(400)]
    docs = spark.createDataFrame([(i // 2, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, output string").repartition(3)
    done = restore_middle(fill_in_middle(docs, percent=90)).collect()
    assert sorted((r.doc_id, r.restored) for r in done) == sorted((i // 2, t or "") for i, t in enumerate(texts))
    assert {r.form for r in done} == {"plain", "psm", "spm"}
    for r in done:
        units = UNIT.findall(r.restored)
        assert r.n == len(units)
        if r.form == "plain":
            assert r.output == r.restored and r.prefix_chars is None and r.middle_chars is None
            continue
        ends = {0, *accumulate(map(len, units))}
        a, b = r.prefix_chars, r.prefix_chars + r.middle_chars
        assert a in ends and b in ends
        prefix, middle, suffix = r.restored[:a], r.restored[a:b], r.restored[b:]
        assert r.output == (f"<P>{prefix}<S>{suffix}<M>{middle}" if r.form == "psm" else f"<S>{suffix}<P>{prefix}<M>{middle}")


def one_edit(a, b):
    if len(a) > len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    return len(b) - len(a) == 1 and any(a == b[:i] + b[i + 1 :] for i in range(len(b)))


@pytest.mark.parametrize("seed", [1, 2])
def test_spelling_variants_equal_brute_force(spark, seed):
    rng = random.Random(seed)
    counts = defaultdict(int)
    for _ in range(40):
        word = "".join(rng.choice("abetoé") for _ in range(rng.randrange(1, 9)))
        for _ in range(12):
            i = rng.randrange(len(word) + 1)
            counts[word[:i] + rng.choice(["", "a", "ß"]) + word[i + rng.randrange(2) :]] += rng.choice([1, 2, 30, 400])
    counts |= {"x" * 3000: 5, "x" * 3001: 50, "漢字": 3, "漢": 40, "": 7}
    rows = [(w, n - 1, "f") for w, n in counts.items()] + [(w, 1, "g") for w in counts] + [(None, 9, "h")]
    got = {r.word: tuple(r)[1:] for r in spelling_variants(spark.createDataFrame(rows, "word string, n long, form string")).collect()}
    kept = {w: n for w, n in counts.items() if n >= 2}
    near = {w: [v for v in kept if one_edit(w, v)] for w in kept}
    forms = {}
    for w in kept:
        n, best = min(((-kept[v], v) for v in near[w]), default=(0, None))
        forms[w] = best if -n >= 10 * kept[w] else None

    def root(w):
        return root(forms[w]) if forms[w] is not None else w

    assert got == {w: (forms[w], root(w), n, len(near[w]), kept.get(forms[w])) for w, n in kept.items()}


def test_words_are_runs_of_latin_letters(spark):
    docs = spark.createDataFrame([("Straße,STRAßE x1y Étude一Étude", 1), (None, 2), ("", 3)], "text string, n long")
    assert dict(word_counts(docs, 2).collect()) == {"straße": 2, "Étude": 2}


def test_no_rows(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert restore_middle(fill_in_middle(docs)).count() == 0
    assert spelling_variants(word_counts(docs)).count() == 0
    assert extract_main_text(spark.createDataFrame([], "page_id long, url string, html string")).count() == 0
