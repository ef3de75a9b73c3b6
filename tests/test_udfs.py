"""User code: row functions, table functions and combiner aggregates."""

from tallyflow import catalog
from tallyflow.operators import udfs
from tests.helpers import rows


def test_row_function(spark, sf001):
    out = catalog.user_row_function(spark, sf001)
    got = {(r[0], r[1], r[2]): r[3] for r in out.collect()}
    decoded = {(r[0], r[1], r[2]): r[3] for r in catalog.decoded_messages(spark, sf001).collect()}
    assert out.count() == catalog._records(spark, sf001).count()
    for key, line in decoded.items():
        assert got[key] == (None if line is None else f"I'm {line}!")


def test_table_function_keeps_empty_tokens(spark):
    df = spark.createDataFrame([("a  b",), ("",), ("  ",), (None,)], "value string")
    got = rows(udfs.apply_table_function(df, udfs.split_on_spaces, "value", "word").groupBy("word").count())
    assert got == [("", 5), ("a", 1), ("b", 1)]


def test_combiner_aggregate_matches_builtin(spark):
    data = [("hot", i % 7) for i in range(3000)] + [("cold", 1), ("cold", None), ("x", None)]
    df = spark.createDataFrame(data, "k string, v int").repartition(6)
    summed = udfs.combine_by_key(df, "k", "v", init=lambda v: v or 0, combine=lambda a, b: a + b, zero=0)
    assert rows(summed) == [("cold", 1), ("hot", sum(i % 7 for i in range(3000))), ("x", 0)]
    longest = udfs.combine_by_key(df, "k", "v", init=lambda v: -1 if v is None else v,
                                  combine=max, zero=-1, name="top")
    assert rows(longest) == [("cold", 1), ("hot", 6), ("x", -1)]


def test_combiner_on_follow_edges(spark, sf001):
    got = dict(rows(catalog.user_combiner_aggregate(spark, sf001)))
    follows = catalog._follows(spark, sf001)
    want = dict(rows(follows.groupBy("followee").agg({"follower": "count"})))
    assert got == want
