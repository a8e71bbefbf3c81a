"""Looking back within keys, one of which spans most ranges."""

from __future__ import annotations

import random

from rougegate.operators.earlier import greatest_earlier
from rougegate.operators.reports import score_regressions


def test_hot_key_over_many_ranges(spark):
    draw = random.Random(3)
    rows = [(draw.choice(["a", "hot", "hot", "hot", "z", "q"]), at,
             draw.choice([None, draw.randint(0, 10 ** 6)])) for at in range(3000)]
    df = spark.createDataFrame(rows, "key string, at int, value int")
    got = {(r.key, r.at): r.earlier for r in greatest_earlier(df, "key", ["at"], "value", 17).collect()}
    want, most = {}, {}
    for key, at, value in rows:
        want[key, at] = most.get(key)
        if value is not None:
            most[key] = max(value, most.get(key, value))
    assert got == want


def test_regressions_of_one_question(spark):
    scores = [0.9, 0.6, None, 0.7, 0.7, 0.5]
    updates = spark.createDataFrame([(i, "1", s) for i, s in enumerate(scores)],
                                    "msg_offset bigint, question_id string, quality_score double")
    for parts in (None, 5):
        assert sorted(tuple(r) for r in score_regressions(updates, parts).collect()) == \
            [(1, "1", 0.6, 0, 0.9), (5, "1", 0.5, 4, 0.7)]
    assert score_regressions(updates.limit(0)).count() == 0
