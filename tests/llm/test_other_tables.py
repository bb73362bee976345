"""Operators on vectors, conversations and pages, against plain Python. All input is made up for the tests."""

from __future__ import annotations

import math
import random

from pyspark.sql import functions as F

from barlake.llm.chat_pairs import preference_pairs
from barlake.llm.html_text import Scores, extract_text, learn_scores, main_text
from barlake.llm.top_k import top_k


def test_top_k_equals_brute_force(spark):
    rng = random.Random(1)
    vectors = {i: [rng.uniform(-1, 1) for _ in range(7)] for i in range(300)}
    vectors |= {i: [0.5] * 7 for i in range(300, 360)} | {400: [float("nan")] * 7, 410: None, 420: [1.0, None], 430: [2.0], 440: []}
    table = spark.createDataFrame([*vectors.items(), (None, [0.1] * 7)], "vec_id bigint, embedding array<double>").repartition(4)
    found: dict[int, list[tuple[int, int]]] = {}
    for r in top_k(table, F.col("vec_id") % 10 == 0, k=6).orderBy("query_id", "rank").collect():
        found.setdefault(r.query_id, []).append((r.vec_id, r.score))
        assert r["rank"] == len(found[r.query_id])
    whole = {i: [math.floor(1024 * x) for x in v] for i, v in vectors.items() if i < 400}
    for query in range(0, 360, 10):
        scores = sorted((-sum(a * b for a, b in zip(whole[query], v)), i) for i, v in whole.items() if i != query)
        assert found.pop(query) == [(i, -s) for s, i in scores[:6]]
    assert not found
    assert top_k(table.limit(0), F.lit(True)).count() == 0


def test_preference_pairs(spark):
    schema = "conv_id bigint, turn int, role string, text string, extra string"
    shared = [(1, 0, "user", "Hi <|assistant|>", ""), (1, 0, "user", "Hi <|assistant|>", "")]
    chosen = [*shared, (1, 1, "assistant", "good", ""), (2, 0, "user", "same", ""), (3, None, None, None, ""), (None, 0, "user", "lost", "")]
    rejected = [*shared, (1, 1, "assistant", "bad", ""), (1, 2, "user", "why", ""), (2, 0, "user", "same", "")]
    rows = {r.conv_id: r for r in preference_pairs(spark.createDataFrame(chosen, schema), spark.createDataFrame(rejected, schema)).collect()}
    assert set(rows) == {1, 2, 3}
    assert rows[1].prompt == "<|user|>\nHi < |assistant|><|end|>\n"
    assert rows[1].chosen == "<|assistant|>\ngood<|end|>\n"
    assert [rows[1].chosen[s.start : s.end] for s in rows[1].chosen_mask] == ["good<|end|>"]
    assert [rows[1].rejected[s.start : s.end] for s in rows[1].rejected_mask] == ["bad<|end|>"]
    assert rows[1].rejected.endswith("<|user|>\nwhy<|end|>\n")
    assert (rows[2].prompt_turns, rows[2].chosen, rows[2].rejected) == (1, "", "")
    assert (rows[3].prompt, rows[3].chosen, rows[3].rejected) == ("", "<||>\n<|end|>\n", "")


def test_main_text_of_pages(spark):
    body = "<p>It was a <b>long</b>&nbsp;day &amp; night,\n and the words went on.</p><p>Then it ended well for everyone here.</p>"
    around = "<html><head><title>T</title><style>p</style></head><body><nav><a href='/'>Home</a></nav>{}<footer>Legal notice</footer><script>var a;</script></body></html>"
    marked = around.replace("{}", f"<article>{body}<div class='comments'><p>First!</p></div></article>")
    plain = around.replace("{}", f"<div>{body}</div>")
    rows = [(1, marked), (2, plain), (3, None), (4, ""), (5, "<"), (6, marked)]
    pages = spark.createDataFrame(rows, "page_id bigint, html string")
    found = {r.page_id: r.t for r in pages.select("page_id", extract_text(F.col("html"), learn_scores(pages)).alias("t")).collect()}
    text = "It was a long day & night, and the words went on.\nThen it ended well for everyone here."
    assert found == {1: text, 2: text, 3: "", 4: "", 5: "<", 6: text}
    assert learn_scores(pages.limit(0)).words == {}


def test_pages_with_faulty_tags_are_read_on():
    # Deliberately faulty markup, made up for the test.
    faults = ["<a href=\"x\"\">", "<img alt=Bob's>", "<p title=\"x>", "<button>", "<svg/>", "<svg width='1' />", "<!-->", "<button><button></button>", "<a title='a > b'>"]
    for fault in faults:
        for later in ("", " isn't", ' "so"'):
            page = f"<article><p>One two</p>{fault}<p>three four{later if 'title=' not in fault else ''}</p></article>"
            assert main_text(page, Scores()) == f"One two\nthree four{later if 'title=' not in fault else ''}", fault
    assert main_text("<p>One two</p><script>var three", Scores()) == "One two"
    assert main_text("<p>One two</p><p class='three", Scores()) == "One two"


def test_boxes_inside_an_article_do_not_part_it():
    links = "<ul>" + "<li><a href='/'>More</a></li>" * 10 + "</ul>"
    page = f"<nav>{links}</nav><article><h1>Title</h1><p>A short lead.</p><div class='ad'>Buy</div><p>{'word ' * 50}</p><aside>{links}</aside><p>The end.</p></article><footer>{links}</footer>"
    assert main_text(page, Scores()) == "\n".join(["Title", "A short lead.", " ".join(["word"] * 50), "The end."])


def test_names_of_articles_that_hold_a_word_for_furniture():
    # Pages made up for the test.
    for part in ("<div class='social-history'>{}</div>", "<section id='notice-periods'>{}</section>", "<div class='related-work intro'>{}</div>"):
        text = "Long ago people met here every week to talk."
        assert main_text(f"<article>{part.format(f'<h2>Past</h2><p>{text}</p>')}</article>", Scores()) == f"Past\n{text}", part
    for name in ("site-footer", "ad", "ad-slot-3", "cookie_banner", "comments-list", "related-posts", "x menu"):
        assert main_text(f"<article><p>One two</p><div class='{name}'>Three</div></article>", Scores()) == "One two", name


def test_an_article_ends_an_unclosed_menu():
    for menu in ("<nav><a href='/'>Home</a>", "<header><div>Site"):
        assert main_text(f"<body>{menu}<article><p>One two three.</p></article></body>", Scores()) == "One two three."
