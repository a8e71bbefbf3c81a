"""A newer export of the corpus: known questions keep their ids. All rows are made up for the test."""

from __future__ import annotations

import random

import pytest

from rougegate.plans.corpus_refresh import merge_export, refresh_corpus

FIELDS = "class_index int, question_title string, question_content string, best_answer string"


def plain(corpus, records):
    """The same, one record after another."""
    free, out = {}, {i: (i, *values, "absent") for i, *values in corpus}
    for i, _, title, content, _ in sorted(corpus):
        free.setdefault((title, content), []).append(i)
    last = max(out, default=0)
    for values in records:
        ids = free.get(values[1:3])
        if ids:
            i = ids.pop(0)
            change = "same" if out[i][1:5] == values else "changed"
        else:
            last = i = last + 1
            change = "new"
        out[i] = (i, *values, change)
    return sorted(out.values())


@pytest.mark.parametrize("known", [0, 300])
def test_refresh_equals_one_record_at_a_time(spark, known):
    rng = random.Random(known)

    def row():
        title = rng.choice([None, "", "hot", "hot", "hot", "t1", "t2", '"', "null"])
        return rng.randrange(3), title, rng.choice([None, "", "c"]), rng.choice([None, "a", "b"])

    corpus = [(i, *row()) for i in rng.sample(range(1, 1000), known)]
    records = [row() for _ in range(400)]
    got = merge_export(spark.createDataFrame(corpus, f"id long, {FIELDS}"),
                       spark.createDataFrame([(*r, n + 1) for n, r in enumerate(records)], f"{FIELDS}, _row long"))
    assert sorted(map(tuple, got.collect()), key=lambda r: r[0]) == plain(corpus, records)


def test_a_malformed_export_writes_nothing(spark, tmp_path):
    corpus = spark.createDataFrame([(1, 1, "t", "c", "a")], f"id long, {FIELDS}")
    (tmp_path / "bad.csv").write_text("h1,h2,h3,h4\n1,t,c,b\n,t,c,d\n")
    with pytest.raises(Exception, match="without class_index"):
        refresh_corpus(spark, corpus, str(tmp_path / "bad.csv"), str(tmp_path / "out"))
    assert not (tmp_path / "out" / "_SUCCESS").exists()
