"""Command-line jobs: outputs, ordering and failure modes."""

import datetime as dt
import os

import pytest

from tallyflow import jobs


def write_files(folder, files):
    os.makedirs(folder, exist_ok=True)
    for name, lines in files.items():
        with open(os.path.join(folder, name), "w") as fh:
            fh.write("\n".join(lines) + "\n")


def read_parts(folder):
    parts = sorted(p for p in os.listdir(folder) if p.startswith("part-"))
    return [open(os.path.join(folder, p)).read().splitlines() for p in parts]


def test_word_count_job(spark, tmp_path):
    src, out = str(tmp_path / "in"), str(tmp_path / "out")
    write_files(src, {"a.txt": ["b a\tc", "", "Zed \"q\" a"], "b.txt": ["é a"]})
    jobs.word_count_job(spark, src, out)
    parts = read_parts(out)
    lines = [line for part in parts for line in part]
    assert sorted(lines) == sorted(['"q"\t1', "Zed\t1", "a\t3", "b\t1", "c\t1", "é\t1"])
    for part in parts:
        keys = [line.split("\t")[0].encode() for line in part]
        assert keys == sorted(keys)
    with pytest.raises(Exception):
        jobs.word_count_job(spark, src, out)


def test_cleaned_job_reports_metrics(spark, tmp_path):
    src, out, pats = str(tmp_path / "in"), str(tmp_path / "out"), str(tmp_path / "skip")
    write_files(src, {"a.txt": ["Red fox, red hen.", "A fox!"]})
    write_files(pats, {"p1.txt": ["\\.", ","], "p2.txt": ["!", "\\."]})
    report = jobs.word_count_cleaned_job(spark, src, out, [f"{pats}/p1.txt", f"{pats}/p2.txt"], False)
    assert report == {"input_words": 6}
    lines = sorted(line for part in read_parts(out) for line in part)
    assert lines == ["a\t1", "fox\t2", "hen\t1", "red\t2"]
    records = [line for part in read_parts(f"{out}-records") for line in part]
    assert len(records) == 1 and records[0].endswith("a.txt\t2")
    with pytest.raises(Exception):
        jobs.word_count_cleaned_job(spark, src, str(tmp_path / "o2"), [f"{pats}/missing.txt"])


def test_space_split_job(spark, tmp_path):
    src, out = str(tmp_path / "in"), str(tmp_path / "out")
    write_files(src, {"a.txt": ["a  b", ""]})
    jobs.word_count_space_split_job(spark, src, out)
    lines = sorted(line for part in read_parts(out) for line in part)
    assert lines == ["Spark say: =2", "Spark say: a=1", "Spark say: b=1"]


def test_log_analysis_job(spark, tmp_path):
    src, base = str(tmp_path / "logs"), str(tmp_path / "out")
    write_files(src, {"app.log": ["t INFO auth x", "t ERROR db y", "t INFO db", "t WARN "]})
    out = jobs.log_analysis_job(spark, src, base, dt.date(2025, 2, 3))
    assert out.endswith("log-analysis-2025.02.03")
    levels = sorted(l for p in read_parts(f"{out}/dimension=logLevel") for l in p)
    modules = sorted(l for p in read_parts(f"{out}/dimension=moduleName") for l in p)
    assert levels == ["ERROR\t1", "INFO\t2"] and modules == ["auth\t1", "db\t2"]
    with pytest.raises(FileNotFoundError):
        jobs.log_analysis_job(spark, str(tmp_path / "missing"), base, dt.date(2025, 2, 3))


def test_command_line_word_count(tmp_path):
    import subprocess
    import sys

    src, out = str(tmp_path / "in"), str(tmp_path / "out")
    write_files(src, {"a.txt": ["x y x", "", "y"]})
    repo = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))
    env = dict(os.environ, PYTHONPATH=repo + os.pathsep + os.environ.get("PYTHONPATH", ""))
    done = subprocess.run(
        [sys.executable, "-m", "tallyflow", "--master", "local[2]", "word-count", src, out],
        cwd=repo, env=env, capture_output=True, text=True, timeout=600,
    )
    assert done.returncode == 0, done.stderr[-2000:]
    assert sorted(line for part in read_parts(out) for line in part) == ["x\t2", "y\t2"]
