"""ROUGE-L scoring of candidate answers against reference answers.

``m`` and ``n`` are the token counts of reference and candidate and ``L`` the
length of their longest common token subsequence.  F1 (the live score) is
``2L / (m + n)``, 0.0 when either side has no tokens (Lin, 2004); recall is
``L / m``, NULL for an empty reference.

Tokenizing and the arithmetic are JVM expressions; only ``L`` (and the
alignment) cross to Python, once per pair, in Arrow batches.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rougegate.functions.lcs import lcs_alignment, lcs_length
from rougegate.functions.text import tokenize


def f1_expr(m: Column, n: Column, lcs: Column) -> Column:
    """ROUGE-L F1 as a double; 0.0 when either side is empty."""
    return (F.when((m == 0) | (n == 0), F.lit(0.0))
            .otherwise(F.try_divide(F.lit(2) * lcs, m + n).cast("double")))


def recall_expr(m: Column, lcs: Column) -> Column:
    return F.try_divide(lcs, m).cast("double")


def with_tokens(df: DataFrame, ref: str = "answer_ref", cand: str = "answer_llm") -> DataFrame:
    return (df.withColumn("_ref_tokens", tokenize(ref))
              .withColumn("_cand_tokens", tokenize(cand)))


def measure_overlap(df: DataFrame, ref: str = "answer_ref", cand: str = "answer_llm"
                    ) -> DataFrame:
    """Add ``m``, ``n`` and ``lcs`` to every pair.

    The pairs keep their partitioning: callers spread small leaf inputs
    (:func:`rougegate.partitioning.spread`) before joins, so the CPU-heavy LCS
    step runs on every core without an extra shuffle here.
    """
    t = with_tokens(df, ref, cand)
    return (t.withColumn("m", F.size("_ref_tokens"))
             .withColumn("n", F.size("_cand_tokens"))
             .withColumn("lcs", F.when((F.col("m") == 0) | (F.col("n") == 0), F.lit(0))
                         .otherwise(lcs_length(F.col("_ref_tokens"), F.col("_cand_tokens"))))
             .drop("_ref_tokens", "_cand_tokens"))


def score_rouge_l(df: DataFrame, ref: str = "answer_ref", cand: str = "answer_llm",
                  out: str = "quality_score", keep_counts: bool = False) -> DataFrame:
    """Add ROUGE-L F1 of ``ref`` against ``cand`` as ``out``."""
    scored = measure_overlap(df, ref, cand)
    scored = scored.withColumn(out, f1_expr(F.col("m"), F.col("n"), F.col("lcs")))
    return scored if keep_counts else scored.drop("m", "n", "lcs")


def score_rouge_l_recall(df: DataFrame, ref: str = "answer_ref", cand: str = "answer_llm",
                         out: str = "recall") -> DataFrame:
    """Add ROUGE-L recall ``L / m`` (NULL for an empty reference) as ``out``."""
    scored = measure_overlap(df, ref, cand)
    return scored.withColumn(out, recall_expr(F.col("m"), F.col("lcs"))).drop("m", "n", "lcs")


def align_answers(df: DataFrame, ref: str = "answer_ref", cand: str = "answer_llm",
                  out: str = "common") -> DataFrame:
    """Add the shared tokens of one LCS of every pair as ``out``."""
    t = with_tokens(df, ref, cand)
    return t.withColumn(out, lcs_alignment(F.col("_ref_tokens"), F.col("_cand_tokens"))) \
            .drop("_ref_tokens", "_cand_tokens")


def score_bin(m: Column, n: Column, lcs: Column, bins: int = 10) -> Column:
    """Equal-width F1 bin ``min(floor(2 * bins * L / (m + n)), bins - 1)``; 0 for empty sides.

    The floor of the double quotient is exact here: for integers below 2**53
    a non-integral quotient lies at least ``1 / (m + n)`` from the next
    integer, far more than the rounding error of one division.
    """
    raw = F.floor((F.lit(2 * bins) * lcs.cast("long")) / (m + n).cast("long")).cast("int")
    return F.when((m == 0) | (n == 0), F.lit(0)).otherwise(F.least(raw, F.lit(bins - 1)))
