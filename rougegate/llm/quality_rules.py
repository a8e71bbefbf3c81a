"""Quality rules learned from labelled documents.

Every document gets a row of counts (:func:`with_statistics`).  From labelled
counts, :func:`learn_rules` learns an ordered list of rules by sequential
covering: a rule grows one threshold at a time until it covers (almost) only
poor documents, is pruned on rows held back from growing, and the documents
it covers leave the training set before the next rule grows.  The result is
a plain list of conditions such as ``n_symbols / greatest(n_words, 1) >= 0.4``
that people can read and edit, and :func:`first_rule` turns it into one
conditional column that Spark evaluates without Python.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf

from rougegate.llm.text import covered, utf8, window_ids

SYMBOLS = b"#*$%&|<>"
CAPITALS = bytes(range(ord("A"), ord("Z") + 1))
REPEAT_WINDOW = 8

COUNTS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
          "n_lines", "n_capitals", "n_marks"]

#: What a rule may test, as SQL over the counts.
FEATURES = {
    "words": "n_words",
    "word length": "word_chars / greatest(n_words, 1)",
    "symbols a word": "n_symbols / greatest(n_words, 1)",
    "repeated lines": "n_dup_lines / greatest(n_lines, 1)",
    "repeated words": "n_repeat_words / greatest(n_words, 1)",
    "capitals a character": "n_capitals / greatest(word_chars, 1)",
    "exclamation marks a word": "n_marks / greatest(n_words, 1)",
}


def count_text(text: bytes) -> tuple[int, ...]:
    """The counts of one text, in the order of ``COUNTS``."""
    words = text.split()
    seen: dict[bytes, int] = {}
    ids = np.fromiter((seen.setdefault(w, len(seen)) for w in words), np.int64, len(words))
    windows = window_ids(ids, REPEAT_WINDOW)
    repeated = 0
    if windows is not None:
        often = np.bincount(windows)[windows] > 1
        repeated = int(covered(np.flatnonzero(often), REPEAT_WINDOW, len(words)).sum())
    lines = [line for line in text.split(b"\n") if line.strip()]
    return (len(words), len(b"".join(words).decode()),
            len(text) - len(text.translate(None, SYMBOLS)), len(lines) - len(set(lines)),
            repeated, len(lines), len(text) - len(text.translate(None, CAPITALS)),
            text.count(b"!"))


def _count_texts(texts: pa.Array) -> pa.Array:
    rows = np.array([count_text(t) for t in utf8(texts)], np.int64).reshape(-1, len(COUNTS))
    return pa.StructArray.from_arrays([pa.array(c) for c in rows.T], COUNTS)


def statistics(text: Column) -> Column:
    """The counts of a text as a struct of longs; a null text counts as empty."""
    kind = "struct<" + ",".join(f"{c}:bigint" for c in COUNTS) + ">"
    return arrow_udf(_count_texts, kind).asNondeterministic()(text)


def with_statistics(documents: DataFrame) -> DataFrame:
    """``doc_id`` and the counts of every document; repeated rows stay."""
    counted = documents.select("doc_id", statistics(F.col("text")).alias("s"))
    return counted.select("doc_id", "s.*")


@dataclass(frozen=True)
class Rule:
    """Reject a document for which every condition holds."""

    conditions: tuple[str, ...]

    @property
    def sql(self) -> str:
        return " AND ".join(f"({c})" for c in self.conditions)


def labelled_features(counts: DataFrame, labels: DataFrame, max_rows: int = 20_000) -> pd.DataFrame:
    """Features and label of at most ``max_rows`` labelled documents, for training.

    Rows with a null ``doc_id`` or ``quality`` are left out.  The choice
    follows a hash of the id, so it is the same in every run.
    """
    known = (labels.select("doc_id", F.col("quality").alias("_quality"))
             .dropna().orderBy(F.xxhash64("doc_id"), "doc_id", "_quality").limit(max_rows))
    return counts.join(known, "doc_id").orderBy("doc_id").select(
        *[F.expr(sql).cast("double").alias(name) for name, sql in FEATURES.items()],
        "_quality").toPandas()


def _best_condition(x: np.ndarray, poor: np.ndarray) -> tuple[float, int, str, float] | None:
    """The threshold test with the highest information gain for poor rows."""
    n, p = len(poor), int(poor.sum())
    before, best = np.log2(p / n), None
    for j in range(x.shape[1]):
        order = np.argsort(x[:, j], kind="stable")
        values, hits = x[order, j], np.cumsum(poor[order])
        cut = np.flatnonzero(values[1:] > values[:-1])  # the test splits after these rows
        for sign, cover, pos in ((">=", n - cut - 1, p - hits[cut]), ("<", cut + 1, hits[cut])):
            with np.errstate(divide="ignore", invalid="ignore"):
                gain = np.where(pos > 0, pos * (np.log2(pos / cover) - before), 0)
            if len(gain) and (best is None or gain.max() > best[0]) and gain.max() > 1e-9:
                k = int(gain.argmax())
                best = float(gain[k]), j, sign, float((values[cut[k]] + values[cut[k] + 1]) / 2)
    return best


def _holds(x: np.ndarray, tests: list[tuple[int, str, float]]) -> np.ndarray:
    keep = np.ones(len(x), bool)
    for j, sign, value in tests:
        keep &= x[:, j] >= value if sign == ">=" else x[:, j] < value
    return keep


def learn_rules(rows: pd.DataFrame, min_precision: float = 0.95, min_cover: int = 3,
                max_conditions: int = 4) -> list[Rule]:
    """An ordered list of rules that reject documents labelled 0.

    A third of the rows prune what the others grew.  A rule is kept only if,
    over all rows still in training, it covers at least ``min_cover`` poor
    documents and poor ones are at least ``min_precision`` of what it covers.
    Without poor or without good rows the list is empty.
    """
    names, sqls = list(FEATURES), list(FEATURES.values())
    x, poor = rows[names].to_numpy(float), (rows["_quality"] == 0).to_numpy()
    held = np.arange(len(rows)) % 3 == 2
    rules: list[Rule] = []
    while (poor & ~held).any() and not poor.all():
        tests: list[tuple[int, str, float]] = []
        inside = ~held
        while len(tests) < max_conditions and not poor[inside].all():
            found = _best_condition(x[inside], poor[inside])
            if found is None:
                break
            tests.append(found[1:])
            inside = ~held & _holds(x, tests)

        def worth(k: int) -> float:
            got = held & _holds(x, tests[:k])
            return (2 * poor[got].sum() - got.sum()) / max(1, got.sum())

        if tests:
            tests = tests[:max(range(1, len(tests) + 1), key=lambda k: (worth(k), -k))]
        got = _holds(x, tests)
        if not tests or poor[got].sum() < min_cover or poor[got].mean() < min_precision:
            break
        rules.append(Rule(tuple(f"{sqls[j]} {sign} {value!r}D" for j, sign, value in tests)))
        x, poor, held = x[~got], poor[~got], held[~got]
    return rules


def first_rule(rules: list[Rule]) -> Column:
    """The number (from 1) of the first rule that rejects a row of counts, else null."""
    number = F.lit(None).cast("int")
    for k in range(len(rules), 0, -1):
        number = F.when(F.expr(rules[k - 1].sql), F.lit(k)).otherwise(number)
    return number


def fails_base(n_words: Column, n_repeat_words: Column) -> Column:
    """Fixed checks before any learned rule: too short, or mostly repeated."""
    return (n_words < 20) | (100 * n_repeat_words > 30 * n_words)


def judge(counts: DataFrame, labels: DataFrame) -> DataFrame:
    """Adds ``base_failed``, ``rule`` and ``kept`` to rows of counts.

    The rules are learned from the labelled rows among ``counts``, which is
    read twice: pass a stored table.
    """
    rules = learn_rules(labelled_features(counts, labels))
    base = fails_base(F.col("n_words"), F.col("n_repeat_words"))
    return (counts.withColumn("base_failed", base).withColumn("rule", first_rule(rules))
            .withColumn("kept", ~F.col("base_failed") & F.col("rule").isNull()))


def keep_good(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """The documents, with their columns, that no check or rule rejects.

    Texts are counted once for learning and once more while filtering, which
    avoids a shuffle of the texts.
    """
    rules = learn_rules(labelled_features(with_statistics(documents), labels))
    counts = documents.select(F.struct("*").alias("row"), statistics(F.col("text")).alias("s"))
    judged = counts.select("row", "s.*")
    good = ~fails_base(F.col("n_words"), F.col("n_repeat_words")) & first_rule(rules).isNull()
    return judged.filter(good).select("row.*")
