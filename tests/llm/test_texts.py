"""Page texts and toxicity."""

import random
import time

import numpy as np

from tallyflow.llm import main_text, toxicity
from tallyflow.llm.main_text import Line, shared_lines, text_lines


def test_blocks_of_a_page():
    html = (
        "<title>x</title><script>var t='</p>';</script><nav><ul><li>menu</li></ul></nav><!-- <p>no</p> -->"
        "<article><header><h1>Big &amp; <b>bold</b></h1></header><p>one\n  two<p>a < b &eacute;"
        "<div class='comments'><div>me too</div><p>and me</p></div><p>end</article><footer>foot</footer>"
    )
    assert [line.text for line in text_lines(html) if not line.frame] == ["Big & bold", "one two", "a < b é", "end"]


def test_frames_without_end_tag_end_where_html_ends_them():
    def kept(html):
        return [line.text for line in text_lines(html) if not line.frame]

    assert kept("<article><p class=ad>buy<p>one<p>two</article>") == ["one", "two"]
    assert kept("<div><p class=ad>buy</div><p>one</p><p>two</p>") == ["one", "two"]
    assert kept("<ul><li class=nav-item><p>a</p>b<ul><li>c</ul>d<li>one</ul><li>two") == ["one", "two"]
    assert kept("<ul><li class='nav-item'>a</ul><p>one<p>two") == ["one", "two"]
    assert kept("<table><tr class=ad><td>a<td>b<tr><td>one<td class=ad>c</table>two") == ["one", "two"]
    assert kept("<dl><dt class=ad>a<dd>one</dl><div class=ad><p>b<div>c</div></p></section>d</div>two") == ["one", "two"]


def test_elements_around_the_article_are_no_frames():
    def kept(html):
        lines = [line for line in text_lines(html) if not line.frame]
        return [line.text for line in lines if line.article] or [line.text for line in lines]

    for name in ("no-sidebar", "has-comments", "content-with-sidebar", "navy", "banner", "menu"):
        assert kept(f"<body class='{name}'><p class=menu>x</p><div id={name}><article><p>one</article></div>") == ["one"]
        assert kept(f"<nav>x</nav><main class='{name}'><p>one</main>") == ["one"]
    assert kept("<form><nav>x</nav><div><article>one</article></div></form>") == ["one"]
    assert kept("<form><nav>x</nav><p>one</p></form>") == ["one"]
    assert kept("<article>one</article><div class=sidebar><article>x</article></div>") == ["one"]
    assert kept("<article><p title=don't>one</p><p>it's</p></article>") == ["one", "it's"]
    assert kept("<article>one <b title='a>b' x = \"c>\">two</b></article>") == ["one two"]


def test_work_grows_with_the_length_of_a_page():
    text = "a <b and " * 200_000
    began = time.perf_counter()
    assert [line.text for line in text_lines("<p>one</p>" + text)] == ["one", "a"]
    assert len(text_lines("<! " * 200_000)) == 0
    assert len(shared_lines(["x"] * 20_000 + ["y"], ["z"] + ["x"] * 15_000)) == 15_000
    assert time.perf_counter() - began < 20


def test_alignment_in_halves_is_as_long(monkeypatch):
    rng = random.Random(4)
    for _ in range(300):
        ours, theirs = (rng.choices("abcd", k=rng.randrange(25)) for _ in range(2))
        monkeypatch.setattr(main_text, "PAIRS_AT_ONCE", 1 << 28)
        whole = shared_lines(ours, theirs)
        monkeypatch.setattr(main_text, "PAIRS_AT_ONCE", 4)
        halves = shared_lines(ours, theirs)
        longest = [[0] * (len(theirs) + 1) for _ in range(len(ours) + 1)]
        for i, a in enumerate(ours):
            for j, b in enumerate(theirs):
                longest[i + 1][j + 1] = longest[i][j] + 1 if a == b else max(longest[i][j + 1], longest[i + 1][j])
        for found in (whole, halves):
            rest = iter(theirs)
            assert len(found) == longest[-1][-1] and all(ours[i] in rest for i in sorted(found))


def test_longest_common_lines():
    assert shared_lines(list("abcbdab"), list("bdcaba")) in ({1, 2, 3, 5}, {1, 2, 5, 6}, {1, 4, 5, 6}, {0, 1, 5, 6}, {1, 3, 5, 6}, {3, 4, 5, 6})
    assert shared_lines([], ["a"]) == set() and shared_lines(list("xyz"), list("xyz")) == {0, 1, 2}


def test_pages_without_articles_lose_what_neighbours_share(spark, no_docs):
    page = "<p>Welcome to our site</p><div>Text {0} of this page</div><p>All rights reserved</p>"
    rows = [(i, f"http://a.example/x/{i}", page.format(i)) for i in range(6)]
    rows += [(10, "http://b.example/", page.format(10)), (11, None, None), (12, "", ""), (13, "http://a.example/x/1", page.format(1))]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    texts = {r.page_id: r.text for r in main_text.extract(pages.repartition(1)).collect()}
    assert all(texts[i] == f"Text {i} of this page" for i in range(6))
    assert texts[13] == texts[1]
    assert texts[10].count("\n") == 2 and texts[11] == texts[12] == ""
    assert main_text.extract(pages.limit(0)).count() == 0
    clashing = main_text.extract(pages.selectExpr("*", "1 AS host", "2 AS path", "3 AS lines", "4 AS content", "5 AS text"))
    assert {r.page_id: r.text for r in clashing.collect()} == texts


def test_articles_keep_lines_that_neighbours_share():
    lines = [Line("shared", False, True), Line("own", False, True), Line("outside", False, False)]
    page = main_text.Page(1, "", "h", "/a", lines)
    assert main_text.main_text(page, [page._replace(page_id=2)]) == "shared\nown"


def test_neighbours_decide_what_markup_leaves_open_around_an_article(spark):
    page = "<div>Our site</div><h1>Headline {0}</h1><article><p>Text {0}</p><p>The end</p></article><nav>{0}</nav><div>Imprint</div>"
    rows = [(i, f"http://a.example/x/{i}", page.format(i)) for i in range(6)] + [(6, "http://b.example/", page.format(6))]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    texts = {r.page_id: r.text for r in main_text.extract(pages).collect()}
    assert all(texts[i] == f"Headline {i}\nText {i}\nThe end" for i in range(6))
    assert texts[6] == "Text 6\nThe end"


def test_toxicity_on_held_out_documents(spark, odd_docs, no_docs):
    # Invented texts: a document is toxic when it holds a form of one of two made-up insults.
    plain = "the a of tree house river stone walks over under green blue quick slow bird".split()
    rows = []
    for i in range(1500):
        words = [plain[(i * 7 + j * j) % len(plain)] for j in range(20 + i % 30)]
        if i % 4 == 0:
            words[i % 20] = ("grobnik", "grobniks", "grobnikly", "zlurp", "zlurping")[i // 4 % 5]
        rows.append((i, " ".join(words), int(i % 4 == 0)))
    table = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    scored = toxicity.score(table.drop("toxic"), table.drop("text")).join(table, "doc_id").where("held_out").collect()
    assert len(scored) > 200 and sum(r.predicted == r.toxic for r in scored) / len(scored) > 0.98
    assert all(0 <= r.score <= 1 for r in scored)

    odd = toxicity.score(odd_docs, table.select("doc_id", "toxic")).collect()
    assert len(odd) == 12 and all(0 <= r.score <= 1 for r in odd)
    assert toxicity.score(no_docs, table.select("doc_id", "toxic")).count() == 0
    assert {r.score for r in toxicity.score(odd_docs, table.select("doc_id", "toxic").limit(0)).collect()} == {0.0}


def test_every_ngram_has_counts_of_its_own(spark):
    # Invented words: enough different n-grams that a table of a few million places would mix some up.
    letters = np.random.default_rng(3).integers(97, 123, (20_000, 9), np.uint8)
    words = sorted({bytes(row).decode() for row in letters})
    grams = {f"\x02{w}\x03"[max(0, end - n):end] for w in words for end in range(2, 12) for n in range(1, 7)}
    table = spark.createDataFrame([(" ".join(words[i::50]), i % 2) for i in range(50)], "text string, toxic int")
    counted = toxicity.count_grams(toxicity.count_words(table, table))
    assert counted.count() == len(grams)
    assert counted.where("size = 6").agg({"shared": "sum"}).first()[0] == 6 * len(words)


def test_toxicity_does_not_depend_on_the_words_at_hand(spark, odd_docs, monkeypatch):
    labels = spark.createDataFrame([(i, i % 2) for i in range(10)], "doc_id long, toxic int")
    texts = odd_docs.select("doc_id", "text")
    gains = toxicity.word_gains(texts, texts.join(labels, "doc_id"))
    results = []
    for count in (toxicity.WORDS_AT_HAND, 3, 0):
        monkeypatch.setattr(toxicity, "WORDS_AT_HAND", count)
        results.append(sorted(map(str, toxicity.measure(texts, gains).collect())))
    assert len(results[0]) == 12 and results[0] == results[1] == results[2]


def test_characters_are_looked_up_a_share_of_the_words_at_a_time(spark, odd_docs, monkeypatch):
    labels = spark.createDataFrame([(i, i % 2) for i in range(10)], "doc_id long, toxic int")
    texts = odd_docs.select("doc_id", "text")
    written = []

    def counted(df, name, inner=toxicity.materialize):
        table = inner(df, name)
        if name == "sums":
            written.append({r.id for r in table.collect()})
        return table

    monkeypatch.setattr(toxicity, "materialize", counted)
    results = []
    for shares in (1, 3):
        monkeypatch.setattr(toxicity, "SHARES", shares)
        results.append(sorted(map(str, toxicity.word_gains(texts, texts.join(labels, "doc_id")).collect())))
    assert results[0] == results[1]
    whole, *parts = written
    assert len(parts) == 3 and set().union(*parts) == whole and sum(map(len, parts)) == len(whole) > max(map(len, parts))
