"""Loading the corpus from CSV: exact values, load order and malformed files.

The CSV texts are made up for the test; some records are deliberately broken.
"""

from __future__ import annotations

import csv
import random

import pytest

from rougegate.sources import corpus_csv

GOOD = (
    'class_index,title,content,answer\n'
    '1,plain,,""\n'
    '2,"with, comma","line one\nline two","say ""hi"""\n'
    '3,"  spaced  ",é ü 中文,\n'
    '5,"cr\r\nlf",x,y\n'
    '4,"",,"tail"\n'
)


def write(path, text):
    path.write_text(text, encoding="utf-8")
    return str(path)


def test_values_are_exact(spark, tmp_path):
    p = write(tmp_path / "a.csv", GOOD)
    rows = corpus_csv.read_corpus_csv(spark, p).orderBy("_row").drop("_row").collect()
    assert [tuple(r) for r in rows] == [
        (1, "plain", None, ""),
        (2, "with, comma", "line one\nline two", 'say "hi"'),
        (3, "  spaced  ", "é ü 中文", None),
        (5, "cr\r\nlf", "x", "y"),
        (4, "", None, "tail"),
    ]


@pytest.mark.parametrize("bad", [
    'class_index,a,b,c\n1,x,y\n',          # a missing field
    'class_index,a,b,c\n1,x,y,z,w\n',      # an extra field
    'class_index,a,b,c\nseven,x,y,z\n',    # a non-integer class index
])
def test_malformed_records_fail(spark, tmp_path, bad):
    p = write(tmp_path / "bad.csv", bad)
    with pytest.raises(Exception):
        corpus_csv.load_corpus_csv(spark, p).collect()


def test_row_ids_follow_file_then_record_order(spark, tmp_path):
    for f in range(4):
        body = "".join(f'{f + 1},"t{f}-{i}",,"a"\n' for i in range(25))
        (tmp_path / f"part-{f}").mkdir()
        write(tmp_path / f"part-{f}" / "data.csv", "h1,h2,h3,h4\n" + body)
    glob = str(tmp_path / "part-*" / "*.csv")
    want = [(f * 25 + i + 1, f"t{f}-{i}") for f in range(4) for i in range(25)]
    for max_bytes in ("128MB", "200"):
        spark.conf.set("spark.sql.files.maxPartitionBytes", max_bytes)
        spark.conf.set("spark.sql.files.openCostInBytes", "0" if max_bytes == "200" else "4MB")
        got = corpus_csv.assign_row_ids(corpus_csv.read_corpus_csv(spark, glob)).collect()
        assert sorted((r.id, r.question_title) for r in got) == want
    spark.conf.unset("spark.sql.files.maxPartitionBytes")
    spark.conf.unset("spark.sql.files.openCostInBytes")


@pytest.fixture
def small_blocks(spark):
    spark.conf.set("spark.sql.files.maxPartitionBytes", "37")
    spark.conf.set("spark.sql.files.openCostInBytes", "0")
    yield
    spark.conf.unset("spark.sql.files.maxPartitionBytes")
    spark.conf.unset("spark.sql.files.openCostInBytes")


@pytest.mark.parametrize("end", ["\n", "\r\n"])
def test_one_file_is_parsed_in_blocks(spark, tmp_path, small_blocks, end):
    """Quoted line breaks, blank lines and a header over many blocks, against Python's parser."""
    rng = random.Random(5)
    parts = ["a", '"', "\n", "\n\n", ",", " ", "é", "1,b,c,d\n", "x" * 40]
    rows = [(i, *("".join(rng.choices(parts, k=rng.randrange(9))) for _ in range(3))) for i in range(150)]
    for name in ("one.csv", "two.csv"):
        with open(tmp_path / name, "w", newline="", encoding="utf-8") as file:
            writer = csv.writer(file, lineterminator=end, quoting=csv.QUOTE_NONNUMERIC)
            writer.writerow(["class", "a\n" * 30, "b", "c"])
            for row in rows:
                writer.writerow(row)
                file.write(end * rng.choice([0, 0, 2]))
    loaded = corpus_csv.read_corpus_csv(spark, str(tmp_path / "*.csv"))
    got = sorted(loaded.collect(), key=lambda r: r._row)
    assert [tuple(r)[:4] for r in got] == rows * 2
    assert [r._row for r in got] == list(range(1, 301))


def test_a_field_that_is_never_closed_stops_the_load(spark, tmp_path):
    p = write(tmp_path / "e.csv", 'h1,h2,h3,h4\n1,"x,y,z\n2,x,y,z\n')
    with pytest.raises(ValueError, match="never closed"):
        corpus_csv.read_corpus_csv(spark, p)


def test_a_second_load_continues_the_ids(spark, tmp_path):
    p = write(tmp_path / "f.csv", GOOD)
    first = corpus_csv.load_corpus(spark, p, str(tmp_path / "first"))
    bad = write(tmp_path / "g.csv", "h1,h2,h3,h4\n1,x,y\n")
    with pytest.raises(Exception):
        corpus_csv.load_corpus(spark, bad, str(tmp_path / "failed"), first)
    second = corpus_csv.load_corpus(spark, p, str(tmp_path / "second"), first)
    assert [r.id for r in second.orderBy("id").collect()] == list(range(1, 11))


def test_load_corpus_rejects_missing_class_index(spark, tmp_path):
    p = write(tmp_path / "c.csv", 'class_index,a,b,c\n1,x,y,z\n,x,y,z\n')
    with pytest.raises(Exception):
        corpus_csv.load_corpus(spark, p, out_path=str(tmp_path / "out")).collect()
    assert not (tmp_path / "out" / "_SUCCESS").exists()


def test_load_corpus_writes_table(spark, tmp_path):
    p = write(tmp_path / "d.csv", GOOD)
    out = corpus_csv.load_corpus(spark, p, out_path=str(tmp_path / "table"))
    assert sorted((r.id, r.class_index) for r in out.collect()) == \
        [(1, 1), (2, 2), (3, 3), (4, 5), (5, 4)]
