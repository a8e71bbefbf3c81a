"""The corpus pipeline from documents to packed sequences."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

import corpus_pipeline


@pytest.mark.skipif("TOKENIZER_DIR" not in os.environ, reason="needs the tokenizer files")
def test_pipeline_packs_what_its_stages_keep(spark, sf0001):
    packed = corpus_pipeline.run(spark, sf0001)
    sizes = packed.groupBy("sequence_id").agg(F.sum("length").alias("n"),
                                              F.max(F.col("offset") + F.col("length")).alias("end"))
    assert packed.count() > 0
    assert sizes.filter("n > 2048 OR n <> end").count() == 0
