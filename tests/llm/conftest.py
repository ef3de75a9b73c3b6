import pytest

# Invented rows: every operator must accept nulls, empty and long texts, repeats and clashing column names.
CLASHING = ("shard long, slot string, length string, start long, keep_id long, kept string, digest string, "
            "spans long, score string, component_id string, path string, id long, content long, first string")


@pytest.fixture(scope="session")
def odd_docs(spark):
    rows = [
        (1, "plain words in a row that are long enough for several shingles"),
        (1, "plain words in a row that are long enough for several shingles"),
        (2, None), (3, ""), (4, " \t\n"), (5, "x"), (6, "word " * 60_000), (7, "y" * 300_000),
        (None, "a text without an id"), (None, None), (8, "é\U0001f600 İ K"),
        (9, "plain words in a row that are long enough for several shingles"),
    ]
    extra = [None] * CLASHING.count(",") + [None]
    return spark.createDataFrame([(*r, *extra) for r in rows], f"doc_id long, text string, {CLASHING}")


@pytest.fixture(scope="session")
def no_docs(odd_docs):
    return odd_docs.limit(0)
