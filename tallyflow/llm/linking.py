"""Groups of similar documents, from index entries that similar documents share.

An index proposes which documents may be similar: those that share an entry.
To find the groups it is not necessary to compare, or even to list, all pairs
of a large group. Every document is first compared with the smallest document
that it shares an entry with. After that, only documents outside the largest
group of an entry are compared with the others there, and of all pairs between
two groups only the closest is checked.

Before the full sets of two documents are compared, small sketches of the sets
rule out most pairs that are not similar. In a sketch every element flips one
bit, so two sketches differ in at most as many bits as the sets differ in
elements, and no similar pair is lost.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyflow.llm.components import components
from tallyflow.llm.shingles import shingle_set
from tallyflow.llm.storage import discard, materialize

# In entries of up to this many documents pairs are listed, so that a pair with many common entries is compared once.
FEW = 8
# Members of a larger entry that one task compares at a time.
BLOCK = 1000
# A sketch has two to four bits per element, between these bounds.
FEWEST_BITS, MOST_BITS = 1 << 8, 1 << 17
# Bits that ids are hashed to where most texts are to be left out before a join.
FILTER_BITS = 1 << 26


def sketch(elements: np.ndarray) -> np.ndarray:
    """Parity bits of a set of 64-bit hashes, as 64-bit words."""
    bits = min(max(FEWEST_BITS, 1 << (2 * len(elements)).bit_length()), MOST_BITS)
    counts = np.bincount((elements >> np.uint64(20)).astype(np.int64) & (bits - 1), minlength=bits)
    return np.packbits((counts & 1).astype(np.uint8), bitorder="little").view(np.uint64)


def _folded(sketches: np.ndarray, words: int) -> np.ndarray:
    """Sketches (one per row) as they would be with fewer bits."""
    return np.bitwise_xor.reduce(sketches.reshape(len(sketches), -1, words), 1)


def most_different(sizes: np.ndarray, percent: int) -> np.ndarray:
    """Most elements that two similar sets with ``sizes`` elements together can differ in."""
    return (100 - percent) * sizes // (100 + percent)


def _most_bits(different: np.ndarray, bits: int) -> np.ndarray:
    """Bits that differ at most, if that many elements do.

    There are never more bits than elements. In a full sketch many elements
    cancel out; then eight standard deviations above the mean are the limit.
    """
    mean = bits / 2 * (1 - np.exp(-2 * different / bits))
    return np.minimum(different, mean + 4 * np.sqrt(bits))


class Sketches:
    """Sketches of the members of an index entry, compared one with many."""

    def __init__(self, column: pa.Array, sizes: np.ndarray, percent: int):
        raw = [np.frombuffer(x, np.uint64) for x in column.to_pylist()]
        self.sizes, self.percent = sizes, percent
        self.words = np.array([len(x) for x in raw])
        self.place = np.zeros(len(raw), np.int64)
        self.rows = {}
        for words in np.unique(self.words):
            where = np.flatnonzero(self.words == words)
            self.place[where] = np.arange(len(where))
            self.rows[words] = np.stack([raw[i] for i in where])

    def apart(self, one: int, others: np.ndarray) -> np.ndarray:
        """Share of elements by which ``one`` seems to differ from each of ``others``; 2 if surely not similar."""
        result = np.full(len(others), 2.0)
        mine = self.rows[self.words[one]][self.place[one]][None]
        small, large = np.minimum(self.sizes[others], self.sizes[one]), np.maximum(self.sizes[others], self.sizes[one])
        fits = 100 * small >= self.percent * large
        for words in np.unique(self.words[others[fits]]):
            where = np.flatnonzero(fits & (self.words[others] == words))
            rows = self.rows[words][self.place[others[where]]]
            least = min(words, mine.shape[1])
            bits = np.bitwise_count(_folded(rows, least) ^ _folded(mine, least)).sum(1)
            together = self.sizes[others[where]] + self.sizes[one]
            close = bits <= _most_bits(most_different(together, self.percent), 64 * least)
            result[where[close]] = bits[close] / together[close]
        return result


def _sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for at in range(0, batch.num_rows, 500):
            part = batch.slice(at, 500)
            sets = [shingle_set(text.as_py()).tobytes() for text in part.column(1)]
            yield pa.RecordBatch.from_arrays([part.column(0), pa.array(sets, pa.large_binary())], ["id", "shingles"])


def likely(rows: DataFrame, ids: DataFrame, how: str = "left_semi") -> DataFrame:
    """The ``rows`` whose ``id`` is in ``ids``, and few others; with ``how="left_anti"`` the rest.

    Each of ``ids`` sets a bit in a filter of bounded size that every task gets.
    A join with ``ids`` then shuffles the rows it needs and not all of them.
    """
    place = F.pmod(F.xxhash64("id"), F.lit(FILTER_BITS))
    marks = ids.select(place.alias("place")).groupBy(F.expr("place DIV 64").alias("word")).agg(
        F.bit_or(F.expr("shiftleft(1L, INT(place % 64))")).alias("bits")
    )
    placed = rows.withColumn("place", place)
    found = (F.expr("place DIV 64") == F.col("word")) & (F.getbit("bits", F.col("place") % 64) == 1)
    return placed.join(F.broadcast(marks), found, how).drop("place")


def without(rows: DataFrame, ids: DataFrame) -> DataFrame:
    """The ``rows`` whose ``id`` is not in ``ids``; most of them are not shuffled for it."""
    return likely(rows, ids, "left_anti").unionByName(likely(rows, ids).join(ids, "id", "left_anti"))


def confirmed(pairs: DataFrame, texts: DataFrame, percent: int) -> DataFrame:
    """The pairs (``a``, ``b``) that are similar by their full shingle sets, read from ``texts`` (``id``, ``text``)."""
    ids = pairs.select(F.explode(F.array("a", "b")).alias("id")).distinct()
    needed = likely(texts, ids).join(ids, "id").select("id", "text")
    sets = materialize(needed.mapInArrow(_sets, "id long, shingles binary"), "shingles")

    def similar(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keep = []
            for one, other in zip(batch.column(2), batch.column(3), strict=True):
                one, other = (np.frombuffer(x.as_py(), np.uint64) for x in (one, other))
                common = len(np.intersect1d(one, other, assume_unique=True))
                keep.append(100 * common >= percent * (len(one) + len(other) - common))
            yield batch.select(["a", "b"]).filter(pa.array(keep, pa.bool_()))

    sides = pairs.select("a", "b").join(sets.select(F.col("id").alias("a"), F.col("shingles").alias("one")), "a").join(
        sets.select(F.col("id").alias("b"), F.col("shingles").alias("other")), "b"
    )
    found = materialize(sides.select("a", "b", "one", "other").mapInArrow(similar, "a long, b long").distinct(), "similar")
    discard(sets)
    return found


def _members(entries: DataFrame) -> DataFrame:
    """``entry``, ``id`` and the smallest id there (``first``), for entries that several documents share.

    Of entries with the same documents, such as the rare words of two copies,
    one stays. They are told by two 64-bit sums over the ids. Large entries with
    nearly the same documents, such as those of many near copies, become one
    entry with the documents of all, so that a document is not compared with
    the same others once per entry. These are told by the document with the
    lowest hash: the more two entries have in common, the likelier it is the
    same, and it belongs to no more entries than one document has.
    """
    # Most entries belong to one document: they go before anything else is shuffled for them.
    ends = entries.groupBy("entry").agg(F.min("id").alias("first"), F.max("id").alias("last"))
    shared = materialize(ends.where("first < last").select("entry", "first"), "shared-entries")
    members = materialize(entries.join(shared, "entry").select("entry", "id", "first"), "members")
    discard(shared)
    sums = [F.sum(F.xxhash64("id", F.lit(salt)).cast("decimal(20,0)")).alias(f"sum{salt}") for salt in (1, 2)]
    sets = members.groupBy("entry").agg(
        F.min("first").alias("first"), *sums, F.count(F.lit(1)).alias("all"), F.min(F.xxhash64("id", F.lit(3))).alias("lowest")
    )
    different = materialize(
        sets.groupBy("first", "sum1", "sum2").agg(F.min("entry").alias("entry"), F.first("all").alias("all"), F.first("lowest").alias("lowest"))
        .select("entry", F.when(F.col("all") > FEW, F.col("lowest")).alias("merged")),
        "different-entries",
    )
    few = members.join(different.where("merged IS NULL"), "entry", "left_semi")
    many = members.join(different.where("merged IS NOT NULL"), "entry").groupBy(F.col("merged").alias("entry"), "id")
    found = materialize(few.unionByName(many.agg(F.min("first").alias("first"))), "members")
    discard(members, different)
    return found


def _compared(pairs: DataFrame, classes: DataFrame, percent: int) -> DataFrame:
    """The distinct ``pairs`` (``a``, ``b``) that may be similar by their sketches, with their ``distance``."""

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            distance = np.full(batch.num_rows, 2.0)
            for row in range(batch.num_rows):
                both = pa.concat_arrays([batch.column(i).slice(row, 1) for i in (4, 5)])
                sizes = np.array([batch.column(i)[row].as_py() for i in (2, 3)])
                distance[row] = Sketches(both, sizes, percent).apart(0, np.array([1]))[0]
            near = pa.array(distance < 2)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).filter(near), batch.column(1).filter(near), pa.array(distance[distance < 2])], ["a", "b", "distance"]
            )

    one = classes.select(F.col("id").alias("a"), F.col("n_shingles").alias("n"), F.col("sketch").alias("one"))
    other = classes.select(F.col("id").alias("b"), F.col("n_shingles").alias("m"), F.col("sketch").alias("other"))
    sized = pairs.join(one, "a").join(other, "b").where(100 * F.least("n", "m") >= percent * F.greatest("n", "m"))
    return sized.select("a", "b", "n", "m", "one", "other").mapInArrow(compare, "a long, b long, distance double")


def _first_pairs(members: DataFrame, classes: DataFrame, percent: int) -> DataFrame:
    """Each document with the smallest one that it shares an entry with, unless their sketches rule it out."""
    firsts = members.where("id > first").groupBy(F.col("id").alias("a")).agg(F.min("first").alias("b"))
    return _compared(firsts, classes, percent).select("a", "b")


def _apart(members: DataFrame, groups: DataFrame, only: DataFrame | None) -> DataFrame:
    """Members of entries that several groups have a share in, with the largest group there and the numbers of members.

    With ``only`` (``component``) other groups don't count.
    """
    placed = members.join(groups, "id", "left").select("entry", "id", F.coalesce("component", "id").alias("component"))
    if only is not None:
        placed = placed.join(only, "component", "left_semi")
    counts = placed.groupBy("entry", "component").agg(F.count(F.lit(1)).alias("n"))
    several = counts.groupBy("entry").agg(
        F.sum("n").alias("all"), F.max(F.struct("n", "component")).alias("largest"), F.count(F.lit(1)).alias("groups")
    ).where("groups > 1")
    return placed.join(several.select("entry", "all", F.col("largest.component").alias("largest"), F.col("largest.n").alias("most")), "entry")


def _listed(rows: DataFrame) -> DataFrame:
    """Pairs of members of different groups, for entries with few members."""
    few = rows.where(F.col("all") <= FEW)
    one = few.select("entry", F.col("id").alias("a"), F.col("component").alias("one"))
    other = few.select("entry", F.col("id").alias("b"), F.col("component").alias("other"))
    return one.join(other, "entry").where("a > b AND one != other").select("a", "b", "one", "other").distinct()


def _cells(rows: DataFrame) -> DataFrame:
    """Entries with many members, cut into cells of bounded size.

    In each entry, members outside its largest group are to be compared with
    all members. Cell (i, j) compares block i of the former with block j of the
    latter.
    """
    rows = rows.where(F.col("all") > FEW).select(
        "entry", "id", "component", "largest",
        F.ceil(F.col("all") / BLOCK).cast("int").alias("blocks"),
        F.ceil((F.col("all") - F.col("most")) / BLOCK).cast("int").alias("apart_blocks"),
    )

    def block(count: str):
        return F.pmod(F.xxhash64("id"), F.col(count)).cast("int")

    apart = rows.where("component != largest").select(
        "*", F.lit(True).alias("apart"), block("apart_blocks").alias("i"), F.explode(F.expr("sequence(0, blocks - 1)")).alias("j")
    )
    others = rows.select(
        "*", F.lit(False).alias("apart"), F.explode(F.expr("sequence(0, apart_blocks - 1)")).alias("i"), block("blocks").alias("j")
    )
    return apart.unionByName(others).select(F.xxhash64("entry", "i", "j").alias("cell"), "id", "component", "apart")


def _by_cell(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """Rows that come sorted by cell, in tables that hold whole cells."""
    waiting = None
    for batch in batches:
        if not batch.num_rows:
            continue
        rows = pa.Table.from_batches([batch])
        rows = rows if waiting is None else pa.concat_tables([waiting, rows])
        cells = rows.column(0).to_numpy()
        last = int(np.searchsorted(cells, cells[-1]))
        if last:
            yield rows.slice(0, last)
        waiting = rows.slice(last)
    if waiting is not None:
        yield waiting


def _close_pairs(
    members: DataFrame, groups: DataFrame, classes: DataFrame, percent: int, only: DataFrame | None = None
) -> DataFrame:
    """Pairs of documents in different groups that share an entry and may be similar.

    These are the closest pairs of each two groups; within a cell, groups that
    closer pairs connect already are left out. With ``only`` (``component``)
    they are all pairs between the groups named there.
    """
    every = only is not None

    def pairs_of(rows: pa.Table) -> Iterator[tuple]:
        cells, ids, labels, apart, sizes = (rows.column(i).to_numpy() for i in range(5))
        edges = np.flatnonzero(np.diff(cells, prepend=cells[0] - 1, append=cells[-1] + 1))
        for begin, end in zip(edges[:-1], edges[1:], strict=True):
            lone = np.flatnonzero(apart[begin:end])
            others = np.flatnonzero(~apart[begin:end])
            if not len(lone) or not len(others):
                continue
            sketches = Sketches(rows.column(5).slice(begin, end - begin).combine_chunks(), sizes[begin:end], percent)
            names, known = ids[begin:end], labels[begin:end]
            joined = known.copy()
            for one in lone:
                near = others[joined[others] != joined[one]]
                distance = sketches.apart(one, near)
                near, distance = near[distance < 2], distance[distance < 2]
                if every:
                    yield from ((names[one], names[i], known[one], known[i], d) for i, d in zip(near, distance, strict=True))
                    continue
                order = np.argsort(distance, kind="stable")
                for at in order[np.sort(np.unique(joined[near[order]], return_index=True)[1])]:
                    yield names[one], names[near[at]], known[one], known[near[at]], distance[at]
                    joined[joined == joined[near[at]]] = joined[one]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in _by_cell(batches):
            found = list(pairs_of(rows))
            columns = list(zip(*found, strict=True)) if found else [()] * 5
            yield pa.RecordBatch.from_arrays(
                [*(pa.array(np.array(c, np.int64)) for c in columns[:4]), pa.array(np.array(columns[4], float))],
                ["a", "b", "one", "other", "distance"],
            )

    rows = materialize(_apart(members, groups, only), "apart")
    cells = _cells(rows).join(classes.select("id", "n_shingles", "sketch"), "id").select(
        "cell", "id", "component", "apart", "n_shingles", "sketch"
    )
    found = cells.repartition("cell").sortWithinPartitions("cell").mapInArrow(
        run, "a long, b long, one long, other long, distance double"
    )
    listed = materialize(_listed(rows), "listed")
    found = found.unionByName(_compared(listed.select("a", "b"), classes, percent).join(listed, ["a", "b"]))
    keys = [F.least("a", "b").alias("low"), F.greatest("a", "b").alias("high")] if every else [
        F.least("one", "other").alias("low"), F.greatest("one", "other").alias("high")
    ]
    closest = found.groupBy(*keys).agg(F.min(F.struct("distance", F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))).alias("pair"))
    pairs = materialize(closest.select("pair.a", "pair.b"), "near-pairs")
    discard(rows, listed)
    return pairs


def connect(entries: DataFrame, classes: DataFrame, texts: DataFrame, percent: int) -> DataFrame:
    """``id`` and ``component`` (smallest id) of the documents that are similar to another one.

    ``entries`` (``entry``, ``id``) is the index, ``classes`` (``id``,
    ``n_shingles``, ``sketch``) holds every indexed document and ``texts``
    (``id``, ``text``) its text. Two documents are linked when they share an
    entry and at least ``percent`` percent of their shingles.
    """
    members = _members(entries)
    # Most documents share no entry; the sketches of the others are read several times.
    indexed = classes.join(members.select("id").distinct(), "id").select("id", "n_shingles", "sketch")
    classes = materialize(indexed, "sketches")
    links = confirmed(materialize(_first_pairs(members, classes, percent), "near-pairs"), texts, percent)
    groups = components(links)
    pairs = _close_pairs(members, groups, classes, percent)
    found = confirmed(pairs, texts, percent)
    links = materialize(links.unionByName(found), "links")
    groups = components(links)
    # Where the closest pair of two groups fails, another may still hold. Then all pairs between groups with a
    # failed pair are checked. They are few: only pairs that sketches cannot tell from similar ones fail.
    failed = pairs.join(found, ["a", "b"], "left_anti").select(F.explode(F.array("a", "b")).alias("id")).distinct()
    only = materialize(
        failed.join(groups, "id", "left").select(F.coalesce("component", "id").alias("component")).distinct(), "failed"
    )
    if not only.isEmpty():
        more = confirmed(_close_pairs(members, groups, classes, percent, only), texts, percent)
        groups = components(links.unionByName(more))
    discard(members, classes)
    return groups
