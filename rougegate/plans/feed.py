"""The question feed: draw, prepare, skip answered questions, publish requests.

Bulk form of a paced traffic generator: one batch plan draws ``k`` corpus
rows uniformly with replacement, prepares them, drops those with an empty
question or an already stored answer (a draw still counts when dropped),
and appends the new requests to the pending topic folder as JSON.
"""

from __future__ import annotations

from collections.abc import Callable
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rougegate.operators import corpus as C
from rougegate.sources import topics as TP
from rougegate.session import ensure_checkpoint_dir


def draw_requests(corpus: DataFrame, stored_answers: DataFrame, k: int = 1000, seed: int = 0,
                  now: datetime | None = None) -> DataFrame:
    """The requests one feed run publishes, each with its draw number.

    A question drawn twice gives two requests with different trace ids.
    """
    drawn = C.sample_questions(corpus, k, seed).join(corpus, "id")
    fresh = C.skip_answered(C.prepare_questions(drawn, keep=("draw_no",)), stored_answers)
    return C.build_requests(fresh, now, keep=("draw_no",))


def feed_questions(spark: SparkSession, corpus: DataFrame,
                   stored_answers: Callable[[], DataFrame], topic_dir: str,
                   k: int = 1000, seed: int = 0, now: datetime | None = None) -> DataFrame:
    """Publish one feed run to ``topic_dir`` and return the published requests.

    ``stored_answers`` is called at each run, so answers stored since the
    last run are skipped.  The requests are checkpointed before publishing so
    their random trace ids are fixed once; records get offsets after the
    topic's last one, in draw order.
    """
    ensure_checkpoint_dir(spark)
    requests = draw_requests(corpus, stored_answers(), k, seed, now).checkpoint(eager=True)
    base = TP.next_offset(spark, topic_dir)
    records = requests.select(
        F.lit(0).alias("msg_partition"),
        (F.lit(base) + F.col("draw_no") - 1).alias("msg_offset"),
        F.current_timestamp().alias("msg_time"),
        F.to_json(F.struct(*C.REQUEST_COLUMNS), {"ignoreNullFields": "false"}).alias("value"))
    TP.publish_batch(records, topic_dir)
    return requests.select(*C.REQUEST_COLUMNS)
