"""Loading a newer export of the corpus without changing the ids of known questions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rougegate.operators.corpus import dense_ids
from rougegate.sources.corpus_csv import highest_id, read_corpus_csv, with_class


def _nth_of_question(rows: DataFrame, place: str) -> DataFrame:
    """``place`` of each row, a digest of its question, and which one of the equal questions it is.

    Rows are numbered by question and place over all partitions, so that a
    question with very many rows is no single task's work.
    """
    question = F.to_json(F.struct("question_title", "question_content"), {"ignoreNullFields": "false"})
    numbered = dense_ids(rows.select(F.sha2(question, 256).alias("question"), place), ["question", place])
    first = numbered.groupBy("question").agg(F.min("_row").alias("first"))
    return numbered.join(first, "question").select(
        "question", (F.col("_row") - F.col("first")).alias("nth"), place)


def match_records(corpus: DataFrame, records: DataFrame) -> DataFrame:
    """The corpus id of each record (``_row``), known or new.

    A record is known if a row has the same title and content (null equals only
    null).  Of equal ones, the first record gets the lowest id, and so on.  The
    others get new ids, in file order, after the highest one so far.
    """
    records = records.withColumnRenamed("_row", "record")
    matched = _nth_of_question(records, "record").join(
        _nth_of_question(corpus, "id"), ["question", "nth"], "left").select("record", "id")
    new = dense_ids(matched.filter("id IS NULL").select("record"), "record")
    return matched.filter("id IS NOT NULL").unionByName(
        new.select("record", (F.col("_row") + highest_id(corpus)).alias("id"))).withColumnRenamed("record", "_row")


def merge_export(corpus: DataFrame, records: DataFrame) -> DataFrame:
    """The corpus after an export, with what became of each row in ``change``.

    Known questions take the class and answer of the export: ``changed`` or
    ``same``.  Rows that the export lacks stay as they are: ``absent``.
    """
    taken = ["class_index", "best_answer"]
    update = records.join(match_records(corpus, records), "_row").select(
        "id", F.struct("class_index", "question_title", "question_content", "best_answer").alias("_new"))
    rows = corpus.withColumn("_old", F.lit(True)).join(update, "id", "full_outer")
    same = F.lit(True)
    for name in taken:
        same &= F.col(name).eqNullSafe(F.col(f"_new.{name}"))
    change = (F.when(F.col("_new").isNull(), "absent").when(F.col("_old").isNull(), "new")
              .when(same, "same").otherwise("changed"))
    values = [F.when(F.col("_new").isNull(), F.col(c)).otherwise(F.col(f"_new.{c}")).alias(c)
              for c in ("class_index", "question_title", "question_content", "best_answer")]
    return rows.select("id", *values, change.alias("change"))


def refresh_corpus(spark: SparkSession, corpus: DataFrame, paths: str | list[str], out_path: str) -> DataFrame:
    """Writes the refreshed corpus to a new folder and returns it.

    A malformed record stops the job; the corpus that it read stays as it was.
    """
    records = with_class(read_corpus_csv(spark, paths))
    merge_export(corpus, records).write.mode("errorifexists").parquet(out_path)
    return spark.read.parquet(out_path)
