"""Dealing documents out to parts of bounded size, so that results about places
in a text can meet the text again.

A document is known by its id and a hash of its text.  A row that repeats both
is the same document: it is no second occurrence of its own text, and it gets
the same result.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf

from rougegate.llm.text import utf8

#: Bytes of text that one task takes in at a time.
PART_BYTES = 12_000_000
#: Stands for a null id in arrays; such documents come last.
NO_ID = np.iinfo(np.int64).max


def in_parts(documents: DataFrame) -> tuple[DataFrame, int]:
    """``doc_id``, ``text``, ``text_hash`` and ``part`` of each row, and the number of parts."""
    size = documents.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    parts = 1 + size // PART_BYTES
    text = F.coalesce("text", F.lit(""))
    keyed = documents.select("doc_id", text.alias("text"), F.xxhash64(text).alias("text_hash"))
    known = F.coalesce("doc_id", F.lit(int(NO_ID)))
    part = F.pmod(F.col("text_hash").bitwiseXOR(known), F.lit(parts)).cast("int")
    return keyed.withColumn("part", part), parts


def part_numbers(doc: np.ndarray, text: np.ndarray, parts: int) -> np.ndarray:
    """The part of each document, as :func:`in_parts` deals them out."""
    return np.mod(text ^ doc, parts)


def ids(column: pa.ChunkedArray | pa.Array) -> np.ndarray:
    return column.fill_null(int(NO_ID)).to_numpy()


def _compress(texts: pa.Array) -> pa.Array:
    press = zstandard.ZstdCompressor()
    return pa.array([press.compress(t) for t in utf8(texts)], pa.binary())


def packed_texts(keyed: DataFrame) -> DataFrame:
    """The rows of :func:`in_parts` with compressed texts, for a shuffle by ``part``.

    Whole texts are most of what such a shuffle moves, and this halves them.
    """
    packed = arrow_udf(_compress, "binary").asNondeterministic()
    return keyed.select("doc_id", "text_hash", "part", packed("text").alias("packed"))


def unpack_texts(table: pa.Table) -> Iterator[tuple[tuple[int, int], bytes]]:
    """Key and UTF-8 text of each row that :func:`packed_texts` made."""
    press = zstandard.ZstdDecompressor()
    for doc, text, packed in zip(ids(table["doc_id"]).tolist(), table["text_hash"].to_pylist(),
                                 (v for chunk in table["packed"].chunks for v in chunk)):
        yield (doc, text), press.decompress(packed.as_py())
