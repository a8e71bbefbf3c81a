"""Question preparation, sampling and the answered-question lookup."""

from __future__ import annotations

from collections import Counter

from pyspark.sql import functions as F

from rougegate.operators import corpus as C

CORPUS_SCHEMA = ("id long, class_index int, question_title string, question_content string, "
                 "best_answer string")


def test_prepare_vectors(spark):
    rows = [
        (1, 1, "Why?", "Details", " yes\n"),
        (2, 1, "Why? ", " Details", "yes"),
        (3, 1, None, "Details", None),
        (4, 1, "\t", None, "yes"),
        (5, 1, "　Q ", "", " a "),
    ]
    got = {r.question_id: r for r in C.prepare_questions(
        spark.createDataFrame(rows, CORPUS_SCHEMA)).collect()}
    assert sorted(got) == ["1", "2", "3", "5"]
    assert (got["1"].question_text, got["1"].answer_ref) == ("Why? Details", "yes")
    assert got["2"].question_text == "Why?   Details"
    assert (got["3"].question_text, got["3"].answer_ref) == ("Details", "")
    assert (got["5"].question_text, got["5"].answer_ref) == ("Q", "a")


def test_skip_and_hits_split_the_input(spark, sf001):
    from rougegate import jobs
    prepared = jobs.prepare_questions(spark, sf001)
    skipped = jobs.skip_answered(spark, sf001)
    hits = jobs.answered_hits(spark, sf001)
    ids = sorted(r.question_id for r in skipped.collect()) + \
        sorted(r.question_id for r in hits.collect())
    assert sorted(ids) == sorted(r.question_id for r in prepared.collect())


def test_sampling_with_replacement_is_stable_and_uniform(spark):
    corpus = spark.range(1, 201).selectExpr("id * 7 AS id")
    a = sorted(C.sample_questions(corpus.repartition(1), 4000, seed=3).collect())
    b = sorted(C.sample_questions(corpus.repartition(7), 4000, seed=3).collect())
    assert a == b
    assert [r.draw_no for r in a] == list(range(1, 4001))
    counts = Counter(r.id for r in a)
    assert set(counts) <= {i * 7 for i in range(1, 201)}
    assert len(counts) > 180 and max(counts.values()) < 60
    c = sorted(C.sample_questions(corpus, 4000, seed=4).collect())
    assert a != c


def test_sampling_empty_corpus(spark):
    empty = spark.range(0).selectExpr("id")
    assert C.sample_questions(empty, 10).count() == 0
    assert C.sample_questions_distinct(empty, 10).count() == 0


def test_distinct_sampling(spark):
    corpus = spark.range(1, 51)
    ids = [r.id for r in C.sample_questions_distinct(corpus.repartition(3), 20, seed=1).collect()]
    assert len(ids) == len(set(ids)) == 20
    again = [r.id for r in C.sample_questions_distinct(corpus.repartition(1), 20, seed=1).collect()]
    assert sorted(ids) == sorted(again)
    assert C.sample_questions_distinct(corpus, 80).count() == 50


def test_dense_ids_follow_order(spark):
    df = spark.range(0, 1000).selectExpr("id * 3 AS key").repartition(6)
    rows = C.dense_ids(df, "key").collect()
    assert sorted((r.key, r._row) for r in rows) == [(3 * i, i + 1) for i in range(1000)]


def test_build_requests(spark, sf001):
    from rougegate import jobs
    reqs = jobs.build_requests(spark, sf001).collect()
    assert len({r.trace_id for r in reqs}) == len(reqs)
    assert all(r.attempt == 0 and r.retry_count == 0 and r.ts > 1.7e9 for r in reqs)
    assert all(len(r.trace_id) == 36 and r.trace_id[14] == "4" for r in reqs)


def test_encode_round_trip(spark, sf001):
    import json
    from rougegate import jobs
    enc = {r.question_id: json.loads(r.json) for r in jobs.encode_messages(spark, sf001).collect()}
    prep = {r.question_id: r for r in jobs.prepare_questions(spark, sf001).collect()}
    assert enc.keys() == prep.keys()
    for qid, msg in enc.items():
        assert set(msg) == {"question_id", "question_text", "answer_ref", "attempt",
                            "retry_count", "trace_id", "ts"}
        assert msg["question_text"] == prep[qid].question_text
        assert msg["answer_ref"] == prep[qid].answer_ref
        assert msg["trace_id"] is None and msg["ts"] is None


def test_feed_publishes_and_skips(spark, sf001, tmp_path):
    from rougegate.catalog import read_table
    from rougegate.plans import feed
    from rougegate.sources.topics import TopicSource
    corpus = read_table(spark, sf001, "qa_corpus")
    answers = read_table(spark, sf001, "stored_answers")
    topic_dir = str(tmp_path / "pending")
    out = feed.feed_questions(spark, corpus, lambda: answers, topic_dir, k=300, seed=9)
    published = out.collect()
    stored = {r.question_id for r in answers.collect()}
    assert published and not any(r.question_id in stored for r in published)
    records = TopicSource.folder(topic_dir).read(spark).collect()
    assert len(records) == len(published)
    second = feed.feed_questions(spark, corpus, lambda: answers, topic_dir, k=300, seed=9)
    assert sorted(r.question_id for r in second.collect()) == \
        sorted(r.question_id for r in published)
    offsets = [r.msg_offset for r in TopicSource.folder(topic_dir).read(spark).collect()]
    assert len(offsets) == len(set(offsets)) == 2 * len(published)


def test_samples_follow_the_smallest_keys(spark):
    corpus = spark.range(1, 301)
    keys = corpus.select("id", C._hash_unit(5, F.col("id")).alias("key")).orderBy("key").collect()
    for k in (1, 120, 300):
        drawn = sorted(r.id for r in C.sample_questions_distinct(corpus, k, seed=5).collect())
        assert drawn == sorted(r.id for r in keys[:k])
    draws = C.sample_questions(corpus, 2000, seed=3).collect()
    assert sorted(r.draw_no for r in draws) == list(range(1, 2001))
    assert len({r.id for r in draws}) > 290  # each row is drawn 6.7 times on average
