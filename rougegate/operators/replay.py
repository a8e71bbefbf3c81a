"""Repairing quarantined messages whose meaning is clear.

Two faults of producers can be undone without guessing: a repeated key (the
last value counts, as most JSON readers have it) and a number sent as a
string in a numeric field.
"""

from __future__ import annotations

import json
import re
import sys

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf

from rougegate.operators.messages import CONSUMERS

cloudpickle.register_pickle_by_value(sys.modules[__name__])

NUMERIC_FIELDS = ("retry_count", "quality_score")
NUMBER = re.compile(r"-?(?:0|[1-9][0-9]*)(?:\.[0-9]+)?(?:[eE][+-]?[0-9]+)?")


def _refuse(constant: str):
    raise ValueError(f"{constant} is not JSON")


def repair_value(value: str | None) -> str | None:
    """The message as one JSON object without repeated keys, or None if it isn't an object."""
    try:
        fields = json.loads(value or "", parse_constant=_refuse)
    except (ValueError, RecursionError):
        return None
    if not isinstance(fields, dict):
        return None
    for name in NUMERIC_FIELDS:
        text = fields.get(name)
        if isinstance(text, str) and NUMBER.fullmatch(text):
            fields[name] = json.loads(text)
    return json.dumps(fields)


def _repair_all(values: pa.Array) -> pa.Array:
    return pa.array([repair_value(v.as_py()) for v in values], pa.string())


def replay(quarantined: DataFrame) -> DataFrame:
    """Repairs quarantined records and gives them to their consumers again.

    ``quarantined`` has ``topic``, ``msg_partition``, ``msg_offset`` and ``value``.  Returns one
    row for each: whether it ``recovered`` and, if so, the ``question_id`` that
    the consumer reads and the repaired ``value``.
    """
    repair = arrow_udf(_repair_all, "string").asNondeterministic()
    out = None
    for topic, consumer in CONSUMERS.items():
        repaired = quarantined.filter(F.col("topic") == topic).select(
            "topic", "msg_partition", "msg_offset", repair("value").alias("value"))
        good = F.col("_stage").isNull()
        judged = consumer(repaired).select(
            "topic", "msg_partition", "msg_offset", good.alias("recovered"),
            F.when(good, F.col("question_id")).alias("question_id"),
            F.when(good, F.col("value")).alias("value"))
        out = judged if out is None else out.unionByName(judged)
    return out
