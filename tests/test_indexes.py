"""Word index, phrases, message patterns and incidents against SQL over the same tables."""

import datetime as dt

import pytest

from tallyflow import catalog
from tallyflow.plans import logs, text
from tests.helpers import assert_same, duck


@pytest.mark.parametrize("name, sql, number", [
    ("word_index", text.WORD_INDEX_SQL, "weight"),
    ("common_phrases", text.COMMON_PHRASES_SQL, "lift"),
])
def test_word_statistics_match_sql(spark, sf001, odd, name, sql, number):
    for folder in (sf001, odd):
        got = getattr(catalog, name)(spark, folder)
        keys = [c for c in got.columns if c != number]
        ours = {tuple(r[k] for k in keys): r[number] for r in got.collect()}
        con = duck(folder)
        theirs = {row[:-1]: row[-1] for row in con.execute(f"SELECT {', '.join(keys)}, {number} FROM ({sql})").fetchall()}
        assert theirs and ours == pytest.approx(theirs, rel=1e-9)


def test_message_patterns_match_sql_and_the_log_counts(spark, sf001, odd):
    for folder in (sf001, odd):
        patterns = catalog.log_message_patterns(spark, folder)
        assert_same(patterns, duck(folder), logs.LOG_MESSAGE_PATTERNS_SQL)
        per_level = {r.level: r["sum(cnt)"] for r in patterns.groupBy("level").sum("cnt").collect()}
        counts = catalog.log_analysis(spark, folder).where("dimension = 'logLevel'").collect()
        assert per_level == {r.value: r.cnt for r in counts}


def test_incidents_match_sql(spark, sf001, odd):
    for folder in (sf001, odd):
        con = duck(folder)
        con.execute("SET TimeZone = 'UTC'")
        epochs = "host, epoch_us(started_at), epoch_us(ended_at), errors, modules"
        want = sorted(con.execute(f"SELECT {epochs} FROM ({logs.HOST_INCIDENTS_SQL})").fetchall())
        got = catalog.host_incidents(spark, folder).selectExpr(
            "host", "unix_micros(started_at)", "unix_micros(ended_at)", "errors", "modules"
        )
        assert want and sorted(map(tuple, got.collect())) == want


def test_incidents_end_after_a_long_gap(spark):
    # Made-up log lines: errors exactly 15 minutes apart belong together, a millisecond more parts them.
    times = ["23:50:00.000", "23:59:59.999", "00:14:59.999", "00:30:00.000", "00:31:00.000"]
    days = ["2025-02-10", "2025-02-10", "2025-02-11", "2025-02-11", "2025-02-11"]
    rows = [("/logs/h1/a.log", f"{d}T{t}Z ERROR m{i % 2} x") for i, (d, t) in enumerate(zip(days, times, strict=True))]
    rows += [("/logs/h1/b.log", x) for x in ("2025-02-30T10:00:00.000Z ERROR m x", "2025-02-11T00:20:00.000Z error m x", "")]
    found = logs.host_incidents(spark.createDataFrame(rows, "file_path string, value string")).orderBy("started_at").collect()
    assert [(r.host, r.errors, r.modules, r.ended_at - r.started_at) for r in found] == [
        ("h1", 3, 2, dt.timedelta(minutes=24, seconds=59, milliseconds=999)), ("h1", 2, 2, dt.timedelta(minutes=1))
    ]
