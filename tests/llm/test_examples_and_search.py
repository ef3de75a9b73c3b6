"""Fill-in-the-middle examples and ranked search."""

import hashlib
import math
import random
import re
from collections import Counter

from pyspark.sql import functions as F

from tallyflow.llm import infilling, ranked_search

WORDS = "alpha beta Gamma δέλτα \U0001f600 é ñ < <P <P> <S> S> > x\ty \n".split(" ")


def _example(doc_id, text):
    """What a row must give, worked out on characters."""
    text, n = text or "", len(text or "")
    digest = hashlib.sha256(f"1:{'' if doc_id is None else doc_id}".encode()).hexdigest()
    h = [int(digest[8 * i:8 * i + 8], 16) for i in range(4)]
    if not text or re.search("<[PSM]>", text) or h[2] % 100 >= 90:
        return doc_id, n, "plain", None, None, text
    a, b = sorted((h[0] % (n + 1), h[1] % (n + 1)))
    if h[3] % 100 < 20:
        return doc_id, n, "spm", a, b - a, f"<S>{text[b:]}<P>{text[:a]}<M>{text[a:b]}"
    return doc_id, n, "psm", a, b - a, f"<P>{text[:a]}<S>{text[b:]}<M>{text[a:b]}"


def test_examples_match_slices_of_characters(spark, odd_docs, monkeypatch):
    monkeypatch.setattr(infilling, "BATCH", 100_000)
    rng = random.Random(1)
    passage = " ".join(rng.choices(WORDS[:7], k=900))
    rows = [(i, " ".join(rng.choices(WORDS[:rng.choice([8, len(WORDS)])], k=rng.choice([1, 9, 90, 3000])))) for i in range(150)]
    rows += [(1000 + i, f"{i} é " * i + passage) for i in range(50)]
    # Made up so that a mark lies across the end of a chunk of the greatest length.
    rows += [(2000 + i, "y" * (infilling.LONGEST - i) + "<M>" + "é" * 70) for i in range(4)]
    rows += [(r.doc_id, r.text) for r in odd_docs.select("doc_id", "text").collect()]
    found = infilling.rearrange(spark.createDataFrame(rows, "doc_id long, text string"))
    back = found.withColumn("back", infilling.restored(F.col("output"), F.col("form"))).collect()
    assert sorted(map(repr, (tuple(r)[:6] for r in back))) == sorted(repr(_example(*row)) for row in rows)
    assert Counter(r.back for r in back) == Counter(text or "" for _, text in rows)
    assert {r.form for r in back} == {"plain", "psm", "spm"}


def test_shared_passages_give_the_same_chunks():
    rng = random.Random(2)
    passage = bytes(rng.choices(range(97, 123), k=20_000))
    chunks = []
    for text in (passage, b"something else before" + passage):
        ends = infilling.chunk_ends(text)
        assert ends[-1] == len(text) and max(b - a for a, b in zip([0, *ends], ends, strict=False)) <= infilling.LONGEST
        chunks.append({text[a:b] for a, b in zip([0, *ends], ends, strict=False)})
    assert len(chunks[0] & chunks[1]) >= len(chunks[0]) - 2


def test_examples_of_odd_rows(odd_docs, no_docs):
    assert infilling.rearrange(odd_docs).count() == 12
    assert infilling.rearrange(no_docs).count() == 0


def _ranked(docs, items, most=10):
    """The ranking by definition, one document and item at a time."""
    term = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")

    def terms(text):
        return [re.sub("[A-Z]", lambda m: m[0].lower(), t) for t in term.findall(text or "")]

    docs = [(i, Counter(terms(t))) for i, t in docs if i is not None]
    docs = [(i, c, c.total()) for i, c in docs if c]
    n_docs, total = len(docs), sum(n for _, _, n in docs)
    rows = []
    for item_id, text in items:
        scores = []
        for doc_id, counts, n in docs:
            score = 0
            for t in terms(text):
                if tf := counts[t]:
                    df = sum(t in c for _, c, _ in docs)
                    weight = math.floor(1000 * math.log((2 * n_docs + 2) / (2 * df + 1)))
                    score += weight * (1_000_000_000 * tf // (1000 * tf + 8 * (25 + 75 * n * n_docs // total)))
            if score:
                scores.append((-score, doc_id))
        rows += [(item_id, rank, doc_id, -score) for rank, (score, doc_id) in enumerate(sorted(scores)[:most], 1)]
    return sorted(rows)


def test_ranking_matches_its_definition(spark, monkeypatch):
    rng = random.Random(5)
    words = [*(f"W{i % 40}" for i in range(60)), "Éa", "éa", "a_b", "c{d", "it's", "\U0001f600", "İ"]
    docs = [(i, " ".join(rng.choices(words[: rng.choice([5, 67])], k=rng.choice([1, 5, 60])))) for i in range(120)]
    docs += [(500, None), (501, ""), (502, " .,"), (None, "W1"), *docs[:20]]
    items = [(i, " ".join(rng.choices(words, k=rng.choice([1, 4, 30])))) for i in range(25)] + [(90, None), (91, "?"), (92, "unknown")]
    tables = [spark.createDataFrame(docs, "doc_id long, text string").repartition(5), spark.createDataFrame(items, "item_id long, text string")]
    for at_once in (1000, 10):
        monkeypatch.setattr(ranked_search, "QUERIES_AT_ONCE", at_once)
        assert sorted(map(tuple, ranked_search.search(*tables).collect())) == _ranked(docs, items)


def test_shared_terms_are_added_up_once():
    queries = [[0, 1, 2, 3, 10 + i] for i in range(8)] + [[5, 5, 5], []]
    graph = ranked_search.sum_graph(queries, 20)
    assert sum(map(len, graph.steps)) <= 3 + 8 + 2
    gains = ranked_search.np.arange(40).reshape(20, 2)
    assert ranked_search.add_up(graph, gains).tolist() == [[int(gains[q, d].sum()) for d in (0, 1)] for q in queries]


def test_search_odd_rows(spark, odd_docs, no_docs):
    items = spark.createDataFrame([(1, "plain WORDS"), (None, "x"), (2, None)], "item_id long, text string")
    assert [(r.item_id, r.rank, r.doc_id) for r in ranked_search.search(odd_docs, items).orderBy("rank").collect()] == [
        (1, 1, 1), (1, 2, 1), (1, 3, 9)
    ]
    assert ranked_search.search(no_docs, items).count() == 0
    assert ranked_search.search(odd_docs, items.limit(0)).count() == 0
