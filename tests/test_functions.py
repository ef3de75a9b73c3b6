"""Column expressions on hand-made edge cases."""

import os
import subprocess
import sys

from pyspark.sql import functions as F

from tallyflow.functions.formats import count_line, legacy_log_line, tagged_key
from tallyflow.functions.messages import decode_utf8, exclaim, wrap_message
from tallyflow.functions.text import (
    fold_case,
    space_tokens,
    space_tokens_all,
    strip_patterns,
    whitespace_tokens,
)

TOKEN_CASES = [
    ("a b", ["a", "b"], ["a", "b"], ["a", "b"]),
    ("a  b", ["a", "b"], ["a", "", "b"], ["a", "", "b"]),
    (" a ", ["a"], ["", "a"], ["", "a", ""]),
    ("", [], [""], [""]),
    ("  ", [], [], ["", "", ""]),
    ("a\tb", ["a", "b"], ["a\tb"], ["a\tb"]),
    ("a\u000bb", ["a\u000bb"], ["a\u000bb"], ["a\u000bb"]),
    ("a\fb\r\nc", ["a", "b", "c"], ["a\fb\r\nc"], ["a\fb\r\nc"]),
    ("x y　z", ["x y　z"], ["x y　z"], ["x y　z"]),
    ("a \t", ["a"], ["a", "\t"], ["a", "\t"]),
]


def test_tokenizers(spark):
    df = spark.createDataFrame([(c[0],) for c in TOKEN_CASES] + [(None,)], "line string")
    out = df.select(
        "line",
        whitespace_tokens("line").alias("ws"),
        space_tokens("line").alias("sp"),
        space_tokens_all("line").alias("all"),
    ).collect()
    got = {r.line: (r.ws, r.sp, r.all) for r in out}
    for line, ws, sp, all_ in TOKEN_CASES:
        assert got[line] == (ws, sp, all_), line
    assert got[None] == (None, None, None)


def test_cleaning_order_and_case(spark):
    df = spark.createDataFrame([("abc",), ("Red fox, red hen.",), ("ΟΔΟΣ İ",)], "line string")
    out = df.select(
        strip_patterns("line", ["ab", "bc"]).alias("ab_bc"),
        strip_patterns("line", ["bc", "ab"]).alias("bc_ab"),
        strip_patterns(fold_case("line"), ["\\.", ",", "", "Red"]).alias("clean"),
    ).collect()
    assert [r.ab_bc for r in out][0] == "c"
    assert [r.bc_ab for r in out][0] == "a"
    assert out[1].clean == "red fox red hen"
    # Unicode default lowercasing: final sigma and dotted capital I.
    assert out[2].clean == "οδος i̇"


def test_decode_and_wrap(spark):
    # Made-up payloads, some deliberately malformed UTF-8.
    cases = [
        (bytes.fromhex("6869"), "I'm hi!"),
        (bytes.fromhex("c3a9"), "I'm é!"),
        (bytes.fromhex("61ff62"), "I'm a�b!"),
        (b"", "I'm !"),
        (bytes.fromhex("eda080"), "I'm ���!"),
        (bytes.fromhex("61e282"), "I'm a�!"),
        (None, None),
    ]
    df = spark.createDataFrame([(c[0],) for c in cases], "value binary")
    got = [r.m for r in df.select(wrap_message(decode_utf8("value")).alias("m")).collect()]
    assert got == [c[1] for c in cases]


def test_decode_matches_python_on_random_bytes(spark):
    import random

    # Made-up random byte strings, mostly malformed UTF-8 on purpose.
    rng = random.Random(7)
    alphabet = [0x41, 0x80, 0xBF, 0xC2, 0xE0, 0xED, 0xF0, 0xF4, 0xFF, 0xA0, 0x9F, 0x90, 0xC3, 0xA9]
    values = [bytes(rng.choice(alphabet) for _ in range(rng.randint(0, 8))) for _ in range(400)]
    df = spark.createDataFrame([(v,) for v in values], "value binary")
    got = [r.s for r in df.select(decode_utf8("value").alias("s")).collect()]
    assert got == [v.decode("utf-8", "replace") for v in values]


def test_formats(spark):
    df = spark.createDataFrame([("w\"x", 12345, "logLevel", "INFO")], "word string, cnt bigint, d string, v string")
    r = df.select(
        count_line("word", "cnt", "spark").alias("s"),
        count_line("word", "cnt", "tsv").alias("t"),
        count_line("word", "cnt", "snapshot").alias("n"),
        tagged_key("d", "v").alias("k"),
        legacy_log_line("v", "cnt").alias("l"),
        exclaim("word").alias("e"),
    ).first()
    assert (r.s, r.t, r.n) == ('Spark say: w"x=12345', 'w"x\t12345', 'w"x,count=12345')
    assert (r.k, r.l, r.e) == ("logLevel::INFO", ":INFO\t12345", 'w"x!')


def test_lowercase_does_not_follow_the_locale_of_the_jvm():
    script = (
        "from pyspark.sql import SparkSession\n"
        "from tallyflow.functions.text import fold_case\n"
        "s = SparkSession.builder.master('local[1]').config('spark.ui.enabled', 'false')"
        ".config('spark.driver.extraJavaOptions', '-Duser.language=tr -Duser.country=TR').getOrCreate()\n"
        "d = s.createDataFrame([('IÉ TITLE ΣΑΣ',)], 'v string')\n"
        "print('FOLDED', ascii(d.select(fold_case('v')).first()[0]))\n"
    )
    # A JVM of its own: this session's variables would attach to the running one.
    env = {k: v for k, v in os.environ.items() if not k.startswith("PYSPARK_GATEWAY")} | {"PYTHONPATH": os.getcwd()}
    run = subprocess.run([sys.executable, "-c", script], env=env, capture_output=True, text=True, timeout=120)
    assert f"FOLDED {ascii('ié title σας')}" in run.stdout, run.stderr[-2000:]
