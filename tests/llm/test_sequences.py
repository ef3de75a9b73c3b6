"""Packing and sharding."""

import os

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tallyflow.llm import packing, sharding


@given(st.integers(1, 100_000))
def test_piece_lengths_are_binary_digits(tokens):
    lengths = packing.piece_lengths(tokens, 4096)
    assert sum(lengths) == tokens and all(n & (n - 1) == 0 and n <= 4096 for n in lengths)
    assert len(set(lengths) - {4096}) == len([n for n in lengths if n < 4096])


def test_pieces_give_back_the_tokens_of_every_text(spark, odd_docs, sf001):
    texts = spark.read.parquet(f"{sf001}/documents.parquet").limit(60).select("doc_id", "text").collect()
    texts += [(-2, "don't  Stop it's\tÁ ΣΑΣ 12ab\n\nx"), (-3, None)]
    docs = spark.createDataFrame(texts, "doc_id long, text string")
    pieces = packing.pack(docs).collect()
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    for doc_id, text in texts:
        own = sorted((p for p in pieces if p.doc_id == doc_id), key=lambda p: p.start)
        ids = np.frombuffer(b"".join(p.ids for p in own), "<u4").tolist()
        assert ids == [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2]
        assert [p.start for p in own] == np.cumsum([0, *(p.length for p in own)])[:-1].tolist()
        assert {p.doc_tokens for p in own} == {len(ids)}
    assert len({p.sequence_id for p in pieces}) == len(pieces)


def test_packing_odd_rows(odd_docs, no_docs):
    rows = packing.pack(odd_docs).collect()
    assert [r.length for r in rows if r.doc_id in (2, 3, 4)] == [1, 1, 1]
    assert packing.pack(no_docs).count() == 0
    with pytest.raises(ValueError):
        packing.pack(no_docs, longest=1000)


def test_buckets_hold_one_length_each(spark, odd_docs, tmp_path):
    packing.write_buckets(packing.pack(odd_docs), str(tmp_path / "packed"))
    folders = [p.name for p in (tmp_path / "packed").iterdir() if p.is_dir()]
    assert "length=1" in folders and all(f.startswith("length=") for f in folders)


def test_hilbert_index_visits_neighbours():
    cells = {sharding.hilbert_index((x, y, z), 3): (x, y, z) for x in range(8) for y in range(8) for z in range(8)}
    assert sorted(cells) == list(range(512))
    steps = [sum(abs(a - b) for a, b in zip(cells[i], cells[i + 1], strict=True)) for i in range(511)]
    assert set(steps) == {1}


def test_shards_are_even_and_narrow(spark, monkeypatch):
    monkeypatch.setattr(sharding, "SLICE_ROWS", 50)
    docs = spark.range(3001).selectExpr(
        "id AS doc_id", "concat('s', CASE WHEN id % 3 = 0 THEN 0 ELSE pmod(hash(id), 9) END) AS source",
        "pmod(hash(id, 1), 1000) AS size", "pmod(hash(id, 2), 1000) AS age",
    )
    rows = sharding.shard(docs, ["size", "age", "source"], shards=24).collect()
    shards = {k: sorted(r.slot for r in rows if r.shard == k) for k in range(24)}
    assert all(slots == list(range(len(slots))) for slots in shards.values())
    assert {len(slots) for slots in shards.values()} == {125, 126}
    assert len({r.doc_id for r in rows}) == 3001
    # A filter on one column needs few shards, for either column.
    for column in ("size", "age"):
        widths = [max(r[column] for r in rows if r.shard == k) - min(r[column] for r in rows if r.shard == k) for k in range(24)]
        assert np.mean(widths) < 700


def test_sharding_odd_rows(odd_docs, no_docs):
    rows = sharding.shard(odd_docs, ["text", "doc_id"], shards=5).collect()
    assert len(rows) == 12 and sorted(r.shard for r in rows) == [0, 0, 0, 1, 1, 2, 2, 2, 3, 3, 4, 4]
    assert sharding.shard(no_docs, ["text"]).count() == 0
