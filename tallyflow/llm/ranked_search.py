"""The best documents for each of many queries, by words they have in common.

Queries that are asked together share words, and often the same sets of words.
Sets that several queries share are found first, pair by pair: two words that
many queries hold become one node, which may again be paired with another. The
result is a graph of sums. For a document each node is added up once, however
many queries build on it, and every query ends in one node, its score.

Documents are scored where they lie; each task keeps its best ones per query.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallyflow.llm.storage import materialize

# Queries answered in one pass over the documents.
QUERIES_AT_ONCE = 1000
# Partial sums that a task holds at a time.
SUMS_AT_ONCE = 1 << 22
# Weight of a document's length, in hundredths.
LENGTH_WEIGHT = 75

# Terms are runs of ASCII letters and digits and of everything beyond ASCII; A to Z count as a to z.
FOLDED = bytes(c if c >= 128 or chr(c).isalnum() else 32 for c in range(256)).lower()


def terms_of(text: bytes | None) -> list[bytes]:
    return (text or b"").translate(FOLDED).split()


class SumGraph(NamedTuple):
    """Sums over terms: nodes 0 and up are terms, the others add two earlier nodes."""

    size: int
    steps: list[np.ndarray]
    queries: np.ndarray


def sum_graph(queries: list[list[int]], n_terms: int) -> SumGraph:
    """Sums that give the total of each query's terms, with those that queries share worked out once.

    In each round every query's nodes are ordered by how many queries hold them,
    and neighbours that several queries have in common are paired first.
    """
    waiting = [list(q) for q in queries]
    size, steps = n_terms, []
    while any(len(nodes) > 1 for nodes in waiting):
        held = Counter(node for nodes in waiting for node in set(nodes))
        for nodes in waiting:
            nodes.sort(key=lambda node: (-held[node], node))
        common = Counter(pair for nodes in waiting for pair in set(zip(nodes, nodes[1:], strict=False)))
        made: dict[tuple[int, int], int] = {}
        for at, nodes in enumerate(waiting):
            places = sorted(range(len(nodes) - 1), key=lambda i: (-common[nodes[i], nodes[i + 1]], i))
            used, paired = set(), []
            for i in places:
                if i not in used and i + 1 not in used:
                    used.update((i, i + 1))
                    paired.append(made.setdefault((nodes[i], nodes[i + 1]), size + len(made)))
            waiting[at] = paired + [node for i, node in enumerate(nodes) if i not in used]
        steps.append(np.array(list(made), np.int64).reshape(-1, 2))
        size += len(made)
    # A query without terms ends in a node that is always 0.
    return SumGraph(size + 1, steps, np.array([nodes[0] if nodes else size for nodes in waiting], np.int64))


def add_up(graph: SumGraph, gains: np.ndarray) -> np.ndarray:
    """Scores of each query (rows) for documents (columns), from what each term gains there."""
    sums = np.zeros((graph.size, gains.shape[1]), np.int64)
    sums[:len(gains)] = gains
    done = len(gains)
    for pairs in graph.steps:
        np.add(sums[pairs[:, 0]], sums[pairs[:, 1]], out=sums[done:done + len(pairs)])
        done += len(pairs)
    return sums[graph.queries]


def _occurrences(texts: DataFrame, numbers: dict[bytes, int]) -> DataFrame:
    """For each document the number of its terms, and which of the ``numbers`` it holds how often."""
    shared = texts.sparkSession.sparkContext.broadcast(numbers)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = shared.value
        for batch in batches:
            rows = []
            for text in batch.column(1):
                terms = terms_of(text.as_py())
                found = np.array([known[t] for t in terms if t in known], np.int32)
                places, times = np.unique(found, return_counts=True)
                rows.append((len(terms), places.tobytes(), times.astype(np.int32).tobytes()))
            lengths, *others = zip(*rows, strict=True) if rows else [()] * 3
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(lengths, pa.int64()), *(pa.array(c, pa.binary()) for c in others)],
                ["doc_id", "length", "terms", "times"],
            )

    return texts.mapInArrow(count, "doc_id long, length long, terms binary, times binary")


def _documents_with(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        terms, documents = np.unique(np.frombuffer(b"".join(batch.column(0).to_pylist()), np.int32), return_counts=True)
        yield pa.RecordBatch.from_arrays([pa.array(terms), pa.array(documents)], ["term", "documents"])


def _best(occurrences: DataFrame, graph: SumGraph, weights: np.ndarray, documents: int, terms: int, most: int) -> DataFrame:
    """The ``most`` best documents of each task for each query, by place of the query."""
    shared = occurrences.sparkSession.sparkContext.broadcast((graph, weights))

    def rank(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        graph, weights = shared.value
        scores = np.zeros((len(graph.queries), most), np.int64)
        ids = np.full(scores.shape, np.iinfo(np.int64).max)
        at_once = max(1, SUMS_AT_ONCE // graph.size)
        for batch in batches:
            for at in range(0, batch.num_rows, at_once):
                part = batch.slice(at, at_once)
                places, times = (part.column(i).to_pylist() for i in (2, 3))
                doc = np.repeat(np.arange(part.num_rows), [len(p) // 4 for p in places])
                place, tf = (np.frombuffer(b"".join(x), np.int32).astype(np.int64) for x in (places, times))
                length = np.array([
                    100 - LENGTH_WEIGHT + LENGTH_WEIGHT * n * documents // terms for n in part.column(1).to_pylist()
                ], np.int64)
                gains = np.zeros((len(weights), part.num_rows), np.int64)
                gains[place, doc] = weights[place] * (1_000_000_000 * tf // (1000 * tf + 8 * length[doc]))
                all_scores = np.concatenate([scores, add_up(graph, gains)], 1)
                names = np.broadcast_to(part.column(0).to_numpy(), (len(ids), part.num_rows))
                all_ids = np.concatenate([ids, names], 1)
                order = np.lexsort((all_ids, -all_scores), axis=1)[:, :most]
                scores, ids = np.take_along_axis(all_scores, order, 1), np.take_along_axis(all_ids, order, 1)
        query, place = np.nonzero(scores)
        yield pa.RecordBatch.from_arrays(
            [pa.array(query), pa.array(ids[query, place]), pa.array(scores[query, place])], ["query", "doc_id", "score"]
        )

    return occurrences.mapInArrow(rank, "query long, doc_id long, score long")


def search(docs: DataFrame, queries: DataFrame, most: int = 10) -> DataFrame:
    """The ``most`` best of ``docs`` (``doc_id``, ``text``) for each of ``queries`` (``item_id``, ``text``).

    Returns ``item_id``, ``rank`` (from 1), ``doc_id`` and ``score``. A score
    adds up, over the query's terms, how rare a term is times how much of the
    document it makes up; it is a whole number, so it does not depend on the
    order of rows. Equal scores are ranked by ``doc_id``.

    Null and empty texts have no terms: such queries find nothing, such
    documents are never found. Rows without an id are left out; of repeated
    rows each is ranked; other columns are ignored; an empty table on either
    side gives no rows.
    """
    spark = docs.sparkSession
    schema = "item_id long, rank int, doc_id long, score long"
    texts = docs.where("doc_id IS NOT NULL").select(F.col("doc_id").cast("long"), F.col("text").cast("binary"))
    items = queries.where("item_id IS NOT NULL").select(F.col("item_id").cast("long"), F.col("text").cast("binary"))
    passes = math.ceil(items.count() / QUERIES_AT_ONCE)
    results = spark.createDataFrame([], schema)
    for number in range(passes):
        asked = items.where(F.pmod(F.xxhash64("item_id"), F.lit(passes)) == number).collect()
        terms = [terms_of(row["text"]) for row in asked]
        numbers = {term: i for i, term in enumerate(sorted(set().union(*terms)))}
        occurrences = materialize(_occurrences(texts, numbers), "occurrences")
        documents, total = occurrences.where("length > 0").agg(F.count(F.lit(1)), F.sum("length")).first()
        held = np.zeros(len(numbers), np.int64)
        counts = occurrences.select("terms").mapInArrow(_documents_with, "term int, documents long")
        for term, n in counts.groupBy("term").agg(F.sum("documents")).collect():
            held[term] = n
        weights = np.array([math.floor(1000 * math.log((2 * documents + 2) / (2 * n + 1))) for n in held.tolist()], np.int64)
        graph = sum_graph([[numbers[t] for t in query] for query in terms], len(numbers))
        best = _best(occurrences.where("length > 0"), graph, weights, documents, total or 1, most)
        names = spark.createDataFrame([(i, row["item_id"]) for i, row in enumerate(asked)], "query long, item_id long")
        in_order = Window.partitionBy("query").orderBy(F.desc("score"), "doc_id")
        ranked = best.withColumn("rank", F.row_number().over(in_order)).where(F.col("rank") <= most)
        results = results.unionByName(ranked.join(F.broadcast(names), "query").select("item_id", "rank", "doc_id", "score"))
    return results
