"""ROUGE-L scoring: hand-worked vectors, laws, and LCS against a plain DP."""

from __future__ import annotations

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from rougegate.functions.lcs import lcs_common, lcs_len
from rougegate.operators import scoring as S

# (reference, candidate, m, n, L, F1, recall, alignment)
VECTORS = [
    ("the cat sat", "The CAT, sat!", 3, 3, 3, 1.0, 1.0, ["the", "cat", "sat"]),
    ("a b c d", "a x c y", 4, 4, 2, 0.5, 0.5, ["a", "c"]),
    ("a b c d e", "a b x y", 5, 4, 2, 4 / 9, 2 / 5, ["a", "b"]),
    ("a b c d", "d c b a", 4, 4, 1, 0.25, 0.25, ["d"]),
    ("a b", "b a", 2, 2, 1, 0.5, 0.5, ["b"]),
    ("a a a b", "a b a", 4, 3, 2, 4 / 7, 0.5, ["a", "b"]),
    ("a b c d e f", "a b", 6, 2, 2, 0.5, 1 / 3, ["a", "b"]),
    ("a b", "x a y b z w v", 2, 7, 2, 4 / 9, 1.0, ["a", "b"]),
    ("¿Qué año?", "que año", 2, 2, 1, 0.5, 0.5, ["año"]),
    ("don't stop_me 3.14", "don t stop me 3 14", 5, 6, 4, 8 / 11, 4 / 5,
     ["don", "t", "3", "14"]),
    ("", "a", 0, 1, 0, 0.0, None, []),
    ("?!", "?!", 0, 0, 0, 0.0, None, []),
    (None, "a b", 0, 2, 0, 0.0, None, []),
]


@pytest.fixture(scope="module")
def pairs(spark):
    rows = [(i, r, c) for i, (r, c, *_rest) in enumerate(VECTORS)]
    return spark.createDataFrame(rows, "msg_offset long, answer_ref string, answer_llm string")


def test_overlap_f1_recall_alignment(pairs):
    counts = {r.msg_offset: r for r in S.measure_overlap(pairs).collect()}
    f1 = {r.msg_offset: r.quality_score for r in S.score_rouge_l(pairs).collect()}
    recall = {r.msg_offset: r.recall for r in S.score_rouge_l_recall(pairs).collect()}
    common = {r.msg_offset: r.common for r in S.align_answers(pairs).collect()}
    for i, (_ref, _cand, m, n, lcs, want_f1, want_recall, want_common) in enumerate(VECTORS):
        assert (counts[i].m, counts[i].n, counts[i].lcs) == (m, n, lcs), i
        assert f1[i] == pytest.approx(want_f1, abs=1e-12), i
        if want_recall is None:
            assert recall[i] is None
        else:
            assert recall[i] == pytest.approx(want_recall, abs=1e-12), i
        assert list(common[i]) == want_common, i


def test_exact_threshold_is_not_rounded(pairs):
    f1 = {r.msg_offset: r.quality_score for r in S.score_rouge_l(pairs).collect()}
    assert f1[1] == 0.5 and f1[2] < 0.5


def _dp_table(a, b):
    t = [[0] * (len(b) + 1) for _ in range(len(a) + 1)]
    for i in range(1, len(a) + 1):
        for j in range(1, len(b) + 1):
            t[i][j] = t[i - 1][j - 1] + 1 if a[i - 1] == b[j - 1] else max(t[i - 1][j], t[i][j - 1])
    return t


def _dp_walk(a, b):
    t = _dp_table(a, b)
    out, i, j = [], len(a), len(b)
    while i > 0 and j > 0:
        if a[i - 1] == b[j - 1]:
            out.append(a[i - 1])
            i, j = i - 1, j - 1
        elif t[i - 1][j] > t[i][j - 1]:
            i -= 1
        else:
            j -= 1
    return out[::-1]


tokens = st.lists(st.sampled_from(["a", "b", "c", "d", "é", "x1"]), max_size=40)


@settings(max_examples=300, deadline=None)
@given(tokens, tokens)
def test_bit_parallel_lcs_matches_dp(a, b):
    want = _dp_table(a, b)[len(a)][len(b)]
    assert lcs_len(a, b) == want
    assert lcs_len(b, a) == want
    assert lcs_common(a, b) == _dp_walk(a, b)
    assert 0 <= want <= min(len(a), len(b))


def test_long_text_is_never_cut():
    a = ["w%d" % (i % 997) for i in range(20_000)]
    b = a[::2]
    assert lcs_len(a, b) == 10_000
    assert len(lcs_common(a, b)) == 10_000


def test_partition_count_does_not_change_scores(spark, pairs):
    one = sorted(S.score_rouge_l(pairs.coalesce(1)).collect())
    many = sorted(S.score_rouge_l(pairs.repartition(5)).collect())
    assert one == many
