"""Results do not depend on how the input or the shuffles are partitioned."""

from __future__ import annotations

from rougegate import jobs
from rougegate.catalog import read_table
from rougegate.operators import routing as RT


def test_routing_ignores_input_partitioning(spark, sf0001):
    topic = read_table(spark, sf0001, "response_topic")
    one = sorted(RT.route_by_quality(topic.coalesce(1)).collect())
    many = sorted(RT.route_by_quality(topic.repartition(7)).collect())
    assert one == many and len(one) > 0


def test_loop_ignores_shuffle_partitions(spark, sf0001):
    before = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        spark.conf.set("spark.sql.shuffle.partitions", "3")
        a = sorted(jobs.run_quality_loop(spark, sf0001).collect())
        spark.conf.set("spark.sql.shuffle.partitions", "11")
        b = sorted(jobs.run_quality_loop(spark, sf0001).collect())
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert a == b and len(a) > 0
