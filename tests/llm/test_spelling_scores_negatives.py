"""Spelling variants, language-model scores and hard negatives, against brute-force versions."""

from __future__ import annotations

import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from rougegate.llm import hard_negatives, katz, spelling
from tests.llm import plain


def made_up_words() -> list[str]:
    """Invented words, many of them one or two edits from another."""
    pick = random.Random(3)
    words = ["aaaaaaa", "aaaaaaaa", "aaaaaaaaa", "abababa", "bababab", "é" * 7, "x" * 300, "x" * 301]
    words += ["".join(pick.choices("abcdé", k=pick.randint(7, 12))) for _ in range(40)]
    for _ in range(400):
        word, at = pick.choice(words), pick.randrange(12)
        words.append(word[:at] + pick.choice(["", "a", "z", "é"]) + word[at + pick.randint(0, 1):])
    return [w for w in words for _ in range(pick.choice([1, 2, 2, 30, 400]))]


@pytest.mark.parametrize("group_rows", [50_000, 5])
def test_near_words(spark, group_rows):
    counts = {w: n for w, n in Counter(made_up_words()).items() if len(w) >= 7}
    words = spark.createDataFrame(list(counts.items()), "word string, n long")
    found: dict = {w: [] for w in counts}
    for r in spelling.near_words(words, group_rows, 100).collect():
        assert r.n == counts[r.near]
        found[r.word].append(r.near)
    want = plain.near_words(counts)
    assert {w: sorted(near) for w, near in found.items()} == {w: sorted(near) for w, near in want.items()}


def test_variants(spark):
    rows = [("colour",)] * 9 + [("flavour",)] * 400 + [("flavoür",)] * 40 + [("flvoür",)] * 9 + [("flavoürs",)] * 4
    rows += [(None,), ("",), ("singular",), ("flavo rs",)]
    words = spark.createDataFrame([(w, "n") for w, in rows], "word string, n string")
    got = {r.word: tuple(r)[1:] for r in spelling.group_variants(words, least_length=6).collect()}
    assert got == {
        "colour": (None, "colour", 9, 0, None), "flavour": (None, "flavour", 400, 1, None),
        "flavoür": ("flavour", "flavour", 40, 3, 400), "flvoür": (None, "flvoür", 9, 1, None),
        "flavoürs": ("flavoür", "flavour", 4, 1, 40)}
    assert spelling.group_variants(words.limit(0)).count() == 0


def test_letter_runs(spark):
    texts = spark.createDataFrame([(1, "ÉCOLE d'Été x2abcıde"), (None, "Ab"), (2, None), (3, "")],
                                  "doc_id long, text string")
    assert sorted((r.doc_id or 0, r.word) for r in spelling.letter_runs(texts, 2).collect()) == [
        (0, "ab"), (1, "abc"), (1, "de"), (1, "École"), (1, "Été")]


@pytest.mark.parametrize("order, block", [(1, 10 ** 7), (2, 3000), (3, 10 ** 7)])
def test_scores(documents, docs, monkeypatch, order, block):
    monkeypatch.setattr(katz, "BLOCK_BYTES", block)
    want = plain.katz(docs, {d for d, _ in docs if d % 4}, order, katz.good_turing)
    rows = katz.score_texts(documents, F.col("doc_id") % 4 != 0, order).collect()
    assert {r.doc_id for r in rows} == set(want) and len(rows) == len(docs)
    for r in rows:
        known, base, score = want[r.doc_id]
        assert r.n_known == known and r.training == bool(r.doc_id % 4)
        assert (r.base_score, r.score) == (pytest.approx(base), pytest.approx(score))


def test_scores_of_odd_tables(odd, nothing):
    rows = katz.score_texts(odd, F.col("doc_id") == 1).collect()
    assert sorted(str(r.doc_id) for r in rows) == ["1", "1", "2", "2", "None", "None", "None"]
    assert {r.train_tokens for r in rows} == {64} and sum(r.training for r in rows) == 2
    assert {r.score for r in katz.score_texts(odd, F.lit(None).cast("boolean")).collect()} == {0.0}
    assert katz.score_texts(nothing, F.lit(True)).count() == 0


def test_hard_negatives(spark):
    pick = random.Random(8)
    rows = [(i, pick.randrange(3), [pick.randrange(-40, 90) for _ in range(20)]) for i in range(300)]
    rows += [(i, i % 2, rows[9][2]) for i in range(300, 320)]  # ties
    rows += [(i, i % 2, [pick.randrange(9)]) for i in range(320, 340)] + [(340, 7, [3] * 20)]
    odd = [(350, None, [1] * 20), (360, 1, None), (None, 1, [1] * 20)]
    frame = spark.createDataFrame([(*r, "x") for r in rows + odd], "vec_id long, label int, vector array<long>, rank string")
    want = plain.hard_negatives(rows, lambda i: i % 10 == 0)
    assert len(want) > 100
    for block in (1 << 19, 2000):
        found = hard_negatives.hard_negatives(frame, F.col("vec_id") % 10 == 0, block=block)
        assert sorted(tuple(r) for r in found.collect()) == want
    assert hard_negatives.hard_negatives(frame.limit(0), F.lit(True)).count() == 0


def test_hard_negatives_with_repeated_ids(spark):
    rows = [(1, 0, [10, 0]), (1, 0, [10, 0]), (2, 0, [9, 0]), (2, 0, [9, 0]), (3, 1, [8, 0]), (4, 1, [1, 0])]
    found = hard_negatives.hard_negatives(
        spark.createDataFrame(rows, "vec_id long, label long, vector array<long>"), F.col("vec_id") == 1)
    assert [tuple(r) for r in found.collect()] == [(1, 2, 1, 3, 90, 80)] * 2
