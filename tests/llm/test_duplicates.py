"""Exact and near duplicates, and graph components."""

import random
import re

import numpy as np
from pyspark.sql import functions as F

import corpus_pipeline
from tallyflow.llm import exact_dedup, jaccard_join, linking, near_dedup
from tallyflow.llm.components import components
from tallyflow.llm.shingles import STRETCH, _hashed_long, shingle_set, word_hashes


def _texts(rows):
    groups = {}
    for doc_id, text in rows:
        groups.setdefault(re.sub(r"[\x20\x09-\x0D]+", " ", text or ""), []).append(doc_id)
    return {d: (min(ids), len(ids), d == min(ids)) for ids in groups.values() for d in ids}


ROWS = [(i, t) for i, t in enumerate(["a  b", "a b", "a\n\tb", None, "", "c", "A b", " a b", "c", "c"], 10)]


def test_groups_equal_texts(spark):
    docs = spark.createDataFrame(ROWS, "doc_id long, text string")
    got = {r.doc_id: (r.keep_id, r.group_size, r.kept) for r in exact_dedup.deduplicate(docs).collect()}
    assert got == _texts(ROWS)


def test_equal_digests_do_not_make_equal_texts(spark):
    docs = spark.createDataFrame(ROWS, "doc_id long, text string")
    weak = exact_dedup.deduplicate(docs, digest=lambda text: F.encode(F.char_length(text).cast("string"), "UTF-8"))
    assert {r.doc_id: (r.keep_id, r.group_size, r.kept) for r in weak.collect()} == _texts(ROWS)


def test_later_runs_know_earlier_documents(spark, tmp_path):
    first = spark.createDataFrame([(5, "one"), (6, "two")], "doc_id long, text string")
    second = spark.createDataFrame([(7, "two"), (8, "three"), (4, "one")], "doc_id long, text string")
    root = str(tmp_path / "state")
    exact_dedup.deduplicate(first, root).collect()
    got = {r.doc_id: (r.keep_id, r.group_size, r.kept) for r in exact_dedup.deduplicate(second, root).collect()}
    assert got == {7: (6, 2, False), 8: (8, 1, True), 4: (4, 2, True)}


def test_exact_dedup_odd_rows(odd_docs, no_docs):
    rows = exact_dedup.deduplicate(odd_docs).collect()
    assert len(rows) == 12
    assert sorted((r.doc_id, r.kept) for r in rows if r.keep_id == 1) == [(1, False), (1, True), (9, False)]
    assert exact_dedup.deduplicate(no_docs).count() == 0


def _near_by_brute_force(rows, percent=75):
    sets = {}
    for doc_id, text in rows:
        words = (text or "").lower().split()
        sets[doc_id] = {tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))} if words else set()
    root = {d: d for d in sets}
    changed = True
    while changed:
        changed = False
        for a, x in sets.items():
            for b, y in sets.items():
                if x and y and 100 * len(x & y) >= percent * len(x | y) and root[a] != root[b]:
                    root[a] = root[b] = min(root[a], root[b])
                    changed = True
    return {d: (len(sets[d]), root[d]) for d in sets}


def _copies(seed):
    """Made-up texts, some of them edited copies, some sharing a passage."""
    rng = random.Random(seed)

    def words(n):
        return ["".join(rng.choices("abcdefgh", k=4)) for _ in range(n)]

    rows, passage = [], words(40)
    for size in [3, 6, 12, 12, 30, 80, 80, 200, 400]:
        base = words(size)
        for _ in range(rng.choice([1, 3, 25])):
            copy = list(base)
            for _ in range(rng.randrange(0, max(1, len(base) // 25) + 1)):
                copy[rng.randrange(len(copy))] = words(1)[0]
            rows.append((len(rows), " ".join(copy)))
    for _ in range(30):
        rows.append((len(rows), " ".join(words(30) + passage + words(20))))
    rng.shuffle(rows)
    return rows


def test_near_duplicates_match_brute_force(spark, monkeypatch):
    monkeypatch.setattr(linking, "BLOCK", 7)
    monkeypatch.setattr(linking, "FEW", 1)
    rows = _copies(3)
    found = near_dedup.find_near_duplicates(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in found} == _near_by_brute_force(rows)
    assert all(r.kept == (r.doc_id == r.component_id) for r in found)


def test_joined_documents_match_brute_force(spark, monkeypatch):
    monkeypatch.setattr(jaccard_join, "RARE", 4)
    monkeypatch.setattr(linking, "FEW", 3)
    rows = _copies(4)
    found = jaccard_join.find_similar(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in found} == _near_by_brute_force(rows, 80)


def test_texts_are_left_out_before_they_are_shuffled(spark, monkeypatch):
    texts = spark.range(3000).selectExpr("id", "STRING(id) text").unionByName(spark.createDataFrame([(None, "x")], "id long, text string"))
    ids = spark.createDataFrame([(i,) for i in [*range(0, 3000, 100), 5000]], "id long")
    found = [r.id for r in linking.likely(texts, ids).collect()]
    assert set(range(0, 3000, 100)) <= set(found) and len(found) < 40
    others = set(range(3000)) - set(range(0, 3000, 100))
    assert {r.id for r in linking.without(texts.where("id >= 0"), ids).collect()} == others
    # With few bits more texts stay, and none that is asked for is lost.
    monkeypatch.setattr(linking, "FILTER_BITS", 100)
    found = [r.id for r in linking.likely(texts, ids).collect()]
    assert set(range(0, 3000, 100)) <= set(found) and len(found) == len(set(found))
    assert sorted(r.id for r in linking.without(texts.where("id >= 0"), ids).collect()) == sorted(others)


def test_entries_with_nearly_the_same_documents_are_one(spark):
    # Every document misses a tenth of the large entries, as near copies do; entry 1000 is of other documents.
    rng = random.Random(6)
    rows = [(entry, i) for entry in range(100) for i in range(200) if rng.random() < 0.9] + [(1000, 500), (1000, 501)]
    members = linking._members(spark.createDataFrame(rows, "entry long, id long")).collect()
    assert len(members) < len(rows) / 3
    together = {}
    for row in members:
        together.setdefault(row.entry, set()).add(row.id)
    for entry in {entry for entry, _ in rows}:
        ids = {i for e, i in rows if e == entry}
        assert any(ids <= others for others in together.values())


def test_similar_sets_share_an_index_entry():
    rng = np.random.default_rng(8)
    for _ in range(400):
        common = int(rng.integers(4, 300)) if rng.random() < 0.9 else int(rng.integers(300, 3000))
        spare = common * 100 // jaccard_join.SIMILARITY - common
        mine = int(rng.integers(0, spare + 1))
        tokens = np.unique(rng.integers(0, 1 << 63, common + spare, np.uint64))
        rng.shuffle(tokens)
        # Tokens of one of them only are as frequent as any, so that nothing but the length of the prefixes helps.
        frequency = dict(zip(tokens.tolist(), rng.choice([2, 5, 40, 90, 90], len(tokens)).tolist(), strict=True))
        entries = []
        for own in (tokens[:common + mine], np.concatenate([tokens[:common], tokens[common + mine:]])):
            prefix = np.sort(own)[:int(jaccard_join.offered(len(own)))]
            entries.append(jaccard_join.index_of(len(own), prefix, np.array([frequency[t] for t in prefix.tolist()])))
        assert len(np.intersect1d(*entries)), (common, mine, spare)


def test_sketches_keep_every_similar_pair():
    rng = np.random.default_rng(9)
    for size in [1, 5, 60, 700, 9_000, 60_000, 300_000]:
        tokens = np.unique(rng.integers(0, 1 << 63, size, np.uint64))
        rng.shuffle(tokens)
        change = int(linking.most_different(np.array(2 * size), 75)) // 2
        for changed, similar in [(0, True), (change, True), (min(size, 3 * change + 3), False)]:
            other = np.concatenate([tokens[changed:], rng.integers(0, 1 << 63, changed, np.uint64)])
            column = linking.pa.array([linking.sketch(x).tobytes() for x in (tokens, other)])
            apart = linking.Sketches(column, np.array([len(tokens), len(other)]), 75).apart(0, np.array([1]))[0]
            assert (apart < 2) == similar, (size, changed)


def test_pairs_at_the_threshold_are_candidates():
    # Simulated signatures of documents that share three quarters of their shingles.
    equal = np.random.default_rng(5).random((100_000, near_dedup.SIGNATURE_VALUES), np.float32) >= 0.25
    chunks = equal.reshape(len(equal), near_dedup.CHUNKS, -1)
    assert (chunks.sum(2) >= near_dedup.CHUNK_VALUES - near_dedup.ERRORS).any(1).all()


def test_a_word_of_any_length_is_one_word():
    long = "y" * (2 * STRETCH + 10)
    assert len(shingle_set(f"one two three four {long}")) == 1
    hashes = word_hashes(f"one {long} two\n{long}z {long}")
    assert len(hashes) == 5 and hashes[1] == hashes[4] != hashes[3] and hashes[0] == word_hashes("one")[0]
    assert _hashed_long(b"word")[0] == word_hashes("word")[0]
    for size in range(STRETCH - 2, STRETCH + 3):
        assert len(word_hashes("a " + "y" * size + " b")) == 3


def test_near_dedup_odd_rows(odd_docs, no_docs):
    rows = near_dedup.find_near_duplicates(odd_docs).collect()
    assert sorted((r.doc_id, r.component_id) for r in rows if r.doc_id) == [
        (1, 1), (1, 1), (2, 2), (3, 3), (4, 4), (5, 5), (6, 6), (7, 7), (8, 8), (9, 1)
    ]
    assert near_dedup.find_near_duplicates(no_docs).count() == 0


def test_join_odd_rows(odd_docs, no_docs):
    rows = jaccard_join.find_similar(odd_docs).collect()
    assert len(rows) == 12
    assert sorted((r.doc_id, r.component_id) for r in rows if r.doc_id) == [
        (1, 1), (1, 1), (2, 2), (3, 3), (4, 4), (5, 5), (6, 6), (7, 7), (8, 8), (9, 1)
    ]
    assert jaccard_join.find_similar(no_docs).count() == 0


def test_components_of_chains_and_stars(spark):
    links = [(i, i + 1) for i in range(1, 40)] + [(100, i) for i in range(101, 130)] + [(50, 50), (7, 3)]
    got = {r.id: r.component for r in components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert {i: got.get(i, i) for i in range(1, 41)} == dict.fromkeys(range(1, 41), 1)
    assert {got.get(i, i) for i in range(100, 130)} == {100}


def test_copy_stage_keeps_one_row_per_text(spark):
    rows = [(1, "a  b"), (2, "a b"), (2, "c d"), (1, "a  b"), (None, "e"), (None, "e"), (3, None), (4, "")]
    docs = spark.createDataFrame([(*row, "x") for row in rows], "doc_id long, text string, digest string")
    kept = corpus_pipeline.drop_copies(spark, docs, "")
    assert kept.columns == docs.columns
    assert sorted((r.doc_id or 0, r.text) for r in kept.select("doc_id", F.coalesce("text", F.lit("")).alias("text")).collect()) == [
        (0, "e"), (1, "a  b"), (2, "c d"), (3, ""),
    ]


def test_copy_stage_matches_a_plain_version(spark):
    # Repeated ids, repeated rows, missing ids and texts that differ in white space only.
    rng = random.Random(1)
    ids, texts = [None, *range(30)], [None, "", " ", "a b", "a  b", "c", "d\te", "d e", "f"]
    rows = [(rng.choice(ids), rng.choice(texts), i % 3) for i in range(200)]
    want = {}
    for doc_id, text, _ in rows:
        plain = re.sub(r"[ \t-\r]+", " ", text or "")
        want[plain] = min(want.get(plain, 99), -1 if doc_id is None else doc_id)
    docs = spark.createDataFrame(rows, "doc_id long, text string, first int")
    kept = corpus_pipeline.drop_copies(spark, docs, "")
    assert kept.columns == docs.columns
    got = [(re.sub(r"[ \t-\r]+", " ", r.text or ""), -1 if r.doc_id is None else r.doc_id) for r in kept.collect()]
    assert sorted(got) == sorted(want.items())
    assert corpus_pipeline.drop_copies(spark, docs.limit(0), "").count() == 0
