"""Toxicity by comparing two Kneser-Ney language models.

Characters of words are predicted from the characters before them, once by a
model of toxic texts and once by a model of ordinary ones. Both fall back on
Kneser-Ney estimates from the counts of all labelled texts together, so an
expression that is rare or new in one class does not count against it, and
inflected or compound forms share what their parts have shown.

The models are tables with a row per n-gram. They hold every n-gram of the
labelled texts, so they grow with the labels, and each step on them is a join or
a sum. What a character adds to the score depends only on the n-gram that ends
there; it is computed once per n-gram and added up for each distinct word of
all texts. Where an n-gram is new, what its context shows is left.

The difference of the two log-likelihoods, normalised by length, is taken over
the whole text and over its words; a logistic function turns these measures
into a probability.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterable, Iterator
from functools import reduce
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyflow.llm.storage import discard, materialize

ORDER = 6
# Characters of evidence after which a class outweighs the shared estimate.
SHARED_WEIGHT = 100.0
# Gains are whole numbers of this fraction, so that sums do not depend on the order of rows.
UNIT = 1 << 24
# Log-likelihood a word must gain from being toxic before it counts on its own.
LEAST_GAIN = 2.0
# Labelled documents, picked by hash, to fit the logistic function on.
CALIBRATION_ROWS = 50_000
# Gains of this many frequent words are kept at hand by each task; other words are looked up by a join.
WORDS_AT_HAND = 200_000
LONGEST_AT_HAND = 50

WORD = re.compile(r"[^\W\d_]+")
MEASURES = ("per_character", "highest_per_character", "highest_word", "spread")
WORDS_AT_ONCE = 100_000
# Characters of words are looked up for one of so many shares of the words at a time, which bounds the disk they take.
SHARES = 4
MISSING = np.iinfo(np.int64).min


def words_of(text: str | None) -> list[str]:
    return WORD.findall((text or "").lower())


def grams_of(words: list[str]) -> Iterator[tuple[np.ndarray, ...]]:
    """Character n-grams of each word, with marks at its begin and end, by length (1 first).

    Each result holds hashes of the n-grams, of their contexts (without the last
    character) and suffixes (without the first), whether no longer n-gram ends
    at the same place, the numbers of the words, and the last characters.
    """
    lengths = np.fromiter(map(len, words), np.int64, len(words)) + 2
    joined = "".join(f"\x02{w}\x03" for w in words)
    letters = np.frombuffer(joined.encode("utf-32-le", "surrogatepass"), np.uint32).astype(np.uint64)
    word = np.repeat(np.arange(len(words)), lengths)
    place = np.arange(len(letters)) - np.repeat(np.cumsum(lengths) - lengths, lengths)

    shorter = np.zeros(len(letters), np.uint64)
    for size in range(1, ORDER + 1):
        context = np.concatenate([shorter[:1], shorter[:-1]])
        key = (context + letters + np.uint64(1)) * np.uint64(0x9E3779B97F4A7C15)
        key = (key ^ (key >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9)
        key ^= key >> np.uint64(32)
        real = (place > 0) & (place >= size - 1)
        longest = (place == size - 1) | (size == ORDER)
        yield (*(k[real].view(np.int64) for k in (key, context, shorter)), longest[real], word[real], letters[real].astype(np.int32))
        shorter = key


def _word_counts(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Texts without a class and of each class that hold a word, combined within the task."""
    counts: dict[int | None, Counter] = {None: Counter(), 0: Counter(), 1: Counter()}

    def emit() -> pa.RecordBatch:
        words = list(set().union(*counts.values()))
        columns = [pa.array([c[w] for w in words], pa.int64()) for c in counts.values()]
        for c in counts.values():
            c.clear()
        return pa.RecordBatch.from_arrays([pa.array(words, pa.string()), *columns], ["word", "texts", "ordinary", "toxic"])

    for batch in batches:
        for text, toxic in zip(batch.column(0), batch.column(1), strict=True):
            counts[toxic.as_py()].update(set(words_of(text.as_py())))
            if sum(map(len, counts.values())) > 2 * WORDS_AT_ONCE:
                yield emit()
    yield emit()


def count_words(texts: DataFrame, labelled: DataFrame) -> DataFrame:
    """Each distinct word of ``texts`` and how many texts, ordinary and toxic ones of ``labelled``, hold it."""

    def counted(rows: DataFrame) -> DataFrame:
        return rows.mapInArrow(_word_counts, "word string, texts long, ordinary long, toxic long")

    def summed(counts: DataFrame) -> DataFrame:
        return counts.groupBy("word").agg(*[F.sum(n).alias(n) for n in ("texts", "ordinary", "toxic")])

    # Labelled texts may come from a shuffle, whose files are gone before the words of all texts are shuffled.
    known = materialize(
        summed(counted(labelled.where(F.col("toxic").isin(0, 1)).select("text", F.col("toxic").cast("int")))), "labelled-words"
    )
    every = counted(texts.select("text", F.lit(None).cast("int").alias("toxic")))
    words = materialize(summed(every.unionByName(known)).select(F.xxhash64("word").alias("id"), "*"), "words")
    discard(known)
    return words


def _gram_counts(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The distinct n-grams in each batch of words, with their counts."""
    for batch in batches:
        counts = [batch.column(i).to_numpy() for i in (1, 2)]
        for size, grams in enumerate(grams_of(batch.column(0).to_pylist()), 1):
            gram, first, which = np.unique(grams[0], return_index=True, return_inverse=True)
            totals = [np.bincount(which, c[grams[4]], len(gram)).astype(np.int64) for c in counts]
            yield pa.RecordBatch.from_arrays(
                [pa.array(x) for x in (gram, *(g[first] for g in (*grams[1:4], grams[5])), np.full(len(gram), size, np.int32), *totals)],
                ["gram", "context", "suffix", "longest", "letter", "size", "ordinary", "toxic"],
            )


def count_grams(words: DataFrame) -> DataFrame:
    """One row per distinct n-gram of the labelled ``words``, with its counts and those of its context.

    Shorter n-grams count by how many characters they follow, not by how often they occur.
    """
    grams = materialize(
        words.where("ordinary + toxic > 0").select("word", "ordinary", "toxic").mapInArrow(
            _gram_counts, "gram long, context long, suffix long, longest boolean, letter int, size int, ordinary long, toxic long"
        ).groupBy("gram").agg(
            *[F.min(n).alias(n) for n in ("context", "suffix", "longest", "letter", "size")],
            *[F.sum(n).alias(n) for n in ("ordinary", "toxic")],
        ),
        "grams",
    )
    follows = grams.groupBy(F.col("suffix").alias("gram")).agg(F.count(F.lit(1)).alias("follows"))
    # A context has as many rows as characters that come after it.
    same = Window.partitionBy("context")
    counts = materialize(grams.join(follows, "gram", "left").withColumn(
        "shared", F.expr("IF(longest, ordinary + toxic, COALESCE(follows, 0))")
    ).select(
        "gram", "context", "suffix", "longest", "letter", "size", "ordinary", "toxic", "shared",
        *[F.sum(n).over(same).alias(f"{n}_context") for n in ("ordinary", "toxic", "shared")],
        F.sum(F.expr("INT(shared > 0)")).over(same).alias("continuations"),
    ), "gram-counts")
    discard(grams)
    return counts


def _in_units(gain: Column) -> Column:
    return F.round(gain * UNIT).cast("long")


def gram_gains(grams: DataFrame) -> DataFrame:
    """How much more likely a character is in toxic than in ordinary texts, by the longest context before it.

    Returns ``context``, ``gains`` by character and ``otherwise``, which goes
    for characters that never followed the context: for these the likelihoods
    differ only by how often the context was seen.
    """
    once, twice = grams.agg(F.count_if(F.col("shared") == 1), F.count_if(F.col("shared") == 2)).first()
    discount = once / (once + 2 * twice) if once else 0.5

    estimate = (F.greatest(F.col("shared") - discount, F.lit(0.0)) + discount * F.col("continuations") * F.col("lower"))
    chance = F.when(
        F.col("shared_context") > 0, F.greatest(estimate / F.greatest("shared_context", F.lit(1)), F.lit(1e-9))
    ).otherwise(F.col("lower"))

    def likelihood(kind: str) -> Column:
        return (F.col(kind) + SHARED_WEIGHT * F.col("chance")) / (F.col(f"{kind}_context") + SHARED_WEIGHT)

    unseen = _in_units(F.log((F.col("ordinary_context") + SHARED_WEIGHT) / (F.col("toxic_context") + SHARED_WEIGHT)))
    levels: list[DataFrame] = []
    for size in range(1, ORDER + 1):
        level = grams.where(F.col("size") == size)
        if levels:
            level = level.join(levels[-1].select(F.col("gram").alias("suffix"), F.col("chance").alias("lower")), "suffix")
        else:
            level = level.withColumn("lower", F.lit(1e-3))
        gain = _in_units(F.log(likelihood("toxic") / likelihood("ordinary")))
        levels.append(materialize(
            level.withColumn("chance", chance).select(
                "gram", "context", "longest", "letter", "chance", gain.alias("gain"), unseen.alias("otherwise")
            ),
            "gram-gains",
        ))
    gains = levels[0]
    for level in levels[1:]:
        gains = gains.unionByName(level)
    # A context is followed by no more characters than there are in Unicode.
    by_letter = F.map_from_entries(F.collect_list(F.when(F.col("longest"), F.struct("letter", "gain"))))
    found = materialize(gains.groupBy("context").agg(by_letter.alias("gains"), F.first("otherwise").alias("otherwise")), "gains")
    discard(*levels)
    return found


def _places(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The characters of each word with the longest context before them."""
    for batch in batches:
        ids = batch.column(0).to_numpy()
        for _, context, _, longest, word, letter in grams_of(batch.column(1).to_pylist()):
            yield pa.RecordBatch.from_arrays(
                [pa.array(x[longest]) for x in (ids[word], context, letter)], ["id", "context", "letter"]
            )


def word_gains(texts: DataFrame, labelled: DataFrame) -> DataFrame:
    """How much more likely each word of ``texts`` is in toxic than in ordinary texts.

    Learned from all rows of ``labelled`` (``text``, ``toxic``) that have a label.
    Without any, every word gains nothing. Returns ``id`` (hash of the word),
    ``word``, ``texts`` (how many hold it) and ``gain`` (natural log, in ``UNIT``).
    """
    words = count_words(texts, labelled)
    grams = count_grams(words)
    gains = gram_gains(grams)
    discard(grams)
    shares = []
    for share in range(SHARES):
        # Characters after a new context gain nothing.
        places = words.where(F.pmod("id", F.lit(SHARES)) == share).select("id", "word").mapInArrow(
            _places, "id long, context long, letter int"
        )
        found = places.join(gains, "context").select("id", F.coalesce(F.col("gains")[F.col("letter")], "otherwise").alias("gain"))
        shares.append(materialize(found.groupBy("id").agg(F.sum("gain").alias("gain")), "sums"))
    sums = reduce(DataFrame.unionByName, shares)
    result = materialize(words.select("id", "word", "texts").join(sums, "id", "left").fillna(0, "gain"), "word-gains")
    discard(words, gains, *shares)
    return result


def gains_at_hand(gains: DataFrame) -> dict[str, int]:
    """Gains of the most frequent words, ``WORDS_AT_HAND`` at most."""
    # Words are picked by the number of binary digits of their count.
    digits = F.length(F.bin("texts"))
    short = gains.where(F.length("word") <= LONGEST_AT_HAND)
    least, held = 65, 0
    for row in sorted(short.groupBy(digits.alias("digits")).count().collect(), reverse=True):
        held += row["count"]
        if held > WORDS_AT_HAND:
            break
        least = row["digits"]
    found = short.where(digits >= least).select("word", "gain").toArrow()
    return dict(zip(found["word"].to_pylist(), found["gain"].to_pylist(), strict=True))


def measure(docs: DataFrame, gains: DataFrame) -> DataFrame:
    """``doc_id`` and the measures of every row of ``docs`` (``doc_id``, ``text``); all 0 without words."""
    at_hand = docs.sparkSession.sparkContext.broadcast(gains_at_hand(gains))
    least = int(LEAST_GAIN * UNIT)
    rare_kind = pa.list_(pa.struct([("word", pa.string()), ("length", pa.int64()), ("times", pa.int64())]))
    kinds = (pa.int64(), pa.int64(), pa.float64(), pa.int64(), pa.int64(), pa.int64(), rare_kind)
    names = ("total", "characters", "highest_per_character", "highest", "above", "words", "rare")

    def sums(text: str | None) -> tuple:
        words = Counter(words_of(text))
        gain = np.fromiter(map(at_hand.value.get, words, repeat(MISSING)), np.int64, len(words))
        length = np.fromiter(map(len, words), np.int64, len(words)) + 1
        times = np.fromiter(words.values(), np.int64, len(words))
        known = gain != MISSING
        rare = []
        if not known.all():
            rare = [{"word": w, "length": len(w) + 1, "times": n} for (w, n), k in zip(words.items(), known, strict=True) if not k]
            gain, length, times = gain[known], length[known], times[known]
        if not len(gain):
            return 0, 0, None, None, 0, 0, rare
        return (int(gain @ times), int(length @ times), float((gain / length).max()), int(gain.max()),
                int(np.maximum(gain - least, 0).sum()), len(gain), rare)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 200):
                part = batch.slice(at, 200)
                columns = zip(*map(sums, part.column(1).to_pylist()), strict=True)
                yield pa.RecordBatch.from_arrays(
                    [part.column(0), *(pa.array(c, k) for c, k in zip(columns, kinds, strict=True))], ["doc_id", *names]
                )

    schema = ("doc_id long, total long, characters long, highest_per_character double, highest long, above long, words long, "
              "rare array<struct<word: string, length: long, times: long>>")
    known = materialize(
        docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(run, schema)
        .withColumn("row", F.monotonically_increasing_id()),
        "known-words",
    )
    rare = known.select("row", F.inline("rare")).withColumn("id", F.xxhash64("word")).drop("word").join(
        gains.select("id", "gain"), "id"
    ).select(
        "row", F.lit(None).cast("long").alias("doc_id"),
        F.expr("gain * times").alias("total"), F.expr("length * times").alias("characters"),
        F.expr("gain / length").alias("highest_per_character"), F.col("gain").alias("highest"),
        F.greatest(F.col("gain") - least, F.lit(0)).alias("above"), F.lit(1).cast("long").alias("words"),
    )
    together = known.drop("rare").unionByName(rare).groupBy("row").agg(
        *[F.max(n).alias(n) for n in ("doc_id", "highest_per_character", "highest")],
        *[F.sum(n).alias(n) for n in ("total", "characters", "above", "words")],
    )
    values = (
        F.try_divide("total", "characters") / UNIT,
        F.col("highest_per_character") / UNIT,
        F.col("highest") / UNIT,
        F.sqrt(F.try_divide(F.col("above") / UNIT, F.sqrt("words"))),
    )
    measured = materialize(
        together.select("doc_id", *[F.coalesce(v, F.lit(0.0)).alias(m) for v, m in zip(values, MEASURES, strict=True)]), "toxicity"
    )
    discard(known)
    return measured


def fit_logistic(values: np.ndarray, toxic: np.ndarray) -> np.ndarray:
    """Weights (intercept first) of a lightly regularised logistic regression."""
    center, scale = values.mean(0), values.std(0) + 1e-9
    inputs = np.column_stack([np.ones(len(values)), (values - center) / scale])
    weights = np.zeros(inputs.shape[1])
    for _ in range(50):
        chance = 1 / (1 + np.exp(-np.clip(inputs @ weights, -30, 30)))
        curve = (inputs.T * (chance * (1 - chance))) @ inputs + 0.5 * np.eye(len(weights))
        weights += np.linalg.solve(curve, inputs.T @ (toxic - chance) - 0.5 * weights)
    slopes = weights[1:] / scale
    return np.concatenate([[weights[0] - slopes @ center], slopes])


def fold(doc_id: str | Column = "doc_id") -> Column:
    """One of five folds, by a checksum of the id."""
    return F.crc32(F.col(doc_id).cast("string") if isinstance(doc_id, str) else doc_id) % 5


def score(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Probability that each row of ``docs`` (``doc_id``, ``text``) is toxic.

    ``labels`` (``doc_id``, ``toxic`` 0 or 1) covers some documents. Fold 0 is
    held out; folds 1 to 3 train the language models, fold 4 the logistic
    function. Returns ``doc_id``, ``held_out``, ``score`` and ``predicted``.

    A null or empty text has measures of 0 and the score that goes with them.
    Without labels of both classes every score is 0. A null id counts as held
    out; repeated rows are each scored; other columns are ignored; an empty
    table gives no rows.
    """
    labels = labels.where("toxic IN (0, 1)").groupBy("doc_id").agg(F.max("toxic").cast("int").alias("toxic"))
    texts = docs.select("doc_id", "text")
    gains = word_gains(texts, texts.where(fold().isin(1, 2, 3)).join(labels.where(fold().isin(1, 2, 3)), "doc_id"))
    measured = measure(texts, gains)
    discard(gains)

    pick = measured.where(fold() == 4).join(labels, "doc_id").orderBy(F.xxhash64("doc_id")).limit(CALIBRATION_ROWS)
    known = np.array(pick.select("toxic", *MEASURES).collect(), float).reshape(-1, 1 + len(MEASURES))
    chance = F.lit(0.0)
    if 0 < known[:, 0].sum() < len(known):
        weights = fit_logistic(known[:, 1:], known[:, 0]).tolist()
        total = sum((F.lit(w) * F.col(m) for w, m in zip(weights[1:], MEASURES, strict=True)), F.lit(weights[0]))
        chance = 1 / (1 + F.exp(-total))
    return measured.select(
        "doc_id",
        F.coalesce(fold() == 0, F.lit(True)).alias("held_out"),
        chance.alias("score"),
        (chance >= 0.5).cast("int").alias("predicted"),
    )
