"""Log counts: sample lines and DuckDB SQL."""

import pytest

from tallyflow import catalog
from tallyflow.plans import logs
from tests.helpers import assert_same, duck, rows

SAMPLE = [
    "2024-01-01 INFO auth login ok",
    "2024-01-01 ERROR db timeout",
    "2024-01-01 INFO db",
    "2024-01-01  INFO auth",
    "2024-01-01 WARN ",
    "",
]


def sample_lines(spark):
    return spark.createDataFrame(
        [("app.log", i + 1, v) for i, v in enumerate(SAMPLE)], "file_path string, line_no bigint, value string"
    )


def test_sample_counts(spark):
    got = rows(logs.log_analysis(sample_lines(spark)))
    assert got == sorted([
        ("logLevel", "", 1), ("logLevel", "ERROR", 1), ("logLevel", "INFO", 2),
        ("moduleName", "INFO", 1), ("moduleName", "auth", 1), ("moduleName", "db", 2),
    ], key=repr)
    legacy = {r[1]: r[3] for r in rows(logs.legacy_log_keys(logs.log_analysis(sample_lines(spark))))}
    assert legacy["INFO"] in (":INFO\t2", ":INFO\t1")
    rejected = rows(logs.rejected_log_lines(sample_lines(spark)))
    assert [(r[1], r[3]) for r in rejected] == [(5, "too_few_fields"), (6, "empty")]
    fields = rows(logs.log_fields(sample_lines(spark)))
    assert [(r[2], r[3]) for r in fields] == [("INFO", "auth"), ("ERROR", "db"), ("INFO", "db"), ("", "INFO")]


CASES = [
    ("log_analysis", logs.LOG_ANALYSIS_SQL),
    ("log_fields", logs.LOG_FIELDS_SQL),
    ("rejected_log_lines", logs.REJECTED_LOG_LINES_SQL),
    ("legacy_log_keys", logs.LEGACY_LOG_KEYS_SQL),
]


@pytest.mark.parametrize("name,sql", CASES)
def test_matches_sql(spark, sf001, name, sql):
    assert_same(getattr(catalog, name)(spark, sf001), duck(sf001), sql)


@pytest.mark.parametrize("name,sql", CASES)
def test_matches_sql_on_odd_rows(spark, odd, name, sql):
    assert_same(getattr(catalog, name)(spark, odd), duck(odd), sql)


def test_laws(spark, sf001):
    counts = rows(catalog.log_analysis(spark, sf001))
    kept = catalog.log_fields(spark, sf001).count()
    for dim in ("logLevel", "moduleName"):
        assert sum(c for d, _, c in counts if d == dim) == kept
    assert {d for d, _, _ in counts} == {"logLevel", "moduleName"}
    distinct = catalog._log_lines(spark, sf001).dropDuplicates(["file_path", "line_no"]).count()
    assert kept + catalog.rejected_log_lines(spark, sf001).count() == distinct


def test_deduplicates_repeated_lines_on_request(spark):
    lines = sample_lines(spark)
    doubled = lines.unionByName(lines)
    assert rows(logs.log_fields(doubled, unique_lines=False)) == rows(logs.log_fields(lines))
