"""Loading the question-and-answer corpus from comma-separated files.

The files have a header line and four fields bound by position:
``class_index, question_title, question_content, best_answer``.  Fields with
commas, quotes or line breaks are quoted with doubled inner quotes.  An
unquoted empty field is NULL and a quoted empty field is ''.  A record with
the wrong number of fields or a non-integer ``class_index`` fails the read.
Lines end with a line feed, with or without a carriage return before it.

One file is read by many tasks.  A line break ends a record if the quotes
before it are even in number.  Each task counts the quotes of its block of the
file.  The counts of all earlier blocks then tell whether a block begins within
quotes, and how many records begin before it, which also numbers the records.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rougegate.schemas import CORPUS_CSV
from rougegate.session import new_work_dir

_CSV_OPTIONS = {
    "mode": "FAILFAST", "multiLine": "true", "lineSep": "\n", "quote": '"', "escape": '"',
    "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false",
    # A NULL marker that never occurs in the data, so that only an unquoted
    # empty field reads as NULL and a quoted empty field stays ''.
    "nullValue": "\u0001\u0002null\u0002\u0001",
}


def _lines(spark: SparkSession, paths: str | list[str]) -> DataFrame:
    """The lines of each block, with what the quotes before them in the block tell.

    ``_odd`` is 1 after an odd number of quotes.  ``_starts`` counts the records
    that have begun in the block so far: first if the block begins outside
    quotes, then if it begins within them.
    """
    lines = spark.read.option("lineSep", "\n").text(paths).select(
        F.col("_metadata.file_path").alias("_file"),
        F.col("_metadata.file_block_start").alias("_block"),
        F.monotonically_increasing_id().alias("_line"), "value",
        (F.length("value") - F.length(F.replace("value", F.lit('"'), F.lit("")))).alias("_quotes"),
        F.col("value").isin("", "\r").alias("_blank"))
    so_far = Window.partitionBy("_file", "_block").orderBy("_line").rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    lines = lines.withColumn("_odd", (F.sum("_quotes").over(so_far) - F.col("_quotes")) % 2)
    begun = [F.count_if(~F.col("_blank") & (F.col("_odd") == odd)).over(so_far) for odd in (0, 1)]
    return lines.withColumn("_starts", F.array(*begun))


def _sum_before(value: Column, window) -> Column:
    return F.coalesce(F.sum(value).over(window.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))


def _blocks(lines: DataFrame) -> DataFrame:
    """One row a block: whether it begins within quotes, and the records before it."""
    blocks = lines.groupBy("_file", "_block").agg(
        F.sum("_quotes").alias("quotes"), F.max(F.col("_starts")[0]).alias("outside"),
        F.max(F.col("_starts")[1]).alias("within"))
    in_file = Window.partitionBy("_file").orderBy("_block")
    blocks = (blocks.withColumn("_open", (_sum_before(F.col("quotes"), in_file) % 2).cast("int"))
              .withColumn("starts", F.when(F.col("_open") == 0, F.col("outside")).otherwise(F.col("within")))
              .withColumn("_in_file", _sum_before(F.col("starts"), in_file))
              .withColumn("_header", ((F.col("_in_file") == 0) & (F.col("starts") > 0)).cast("int")))
    return blocks.select(  # all blocks in one window: a row stands for many megabytes of text
        "_file", "_block", "_open", "_in_file", "_header", "quotes",
        _sum_before(F.col("starts") - F.col("_header"), Window.orderBy("_file", "_block")).alias("_before"))


def read_corpus_csv(spark: SparkSession, paths: str | list[str]) -> DataFrame:
    """Parse corpus CSV files into typed columns plus ``_row``, their place in load order.

    Places run from 1 without gaps, by file name and then by position in the file.
    """
    folder = new_work_dir(spark, "csv-lines")
    _lines(spark, paths).write.parquet(f"{folder}/lines")  # later scans might cut other blocks
    lines = spark.read.parquet(f"{folder}/lines")
    _blocks(lines).write.parquet(f"{folder}/blocks")
    blocks = spark.read.parquet(f"{folder}/blocks")
    unclosed = blocks.groupBy("_file").agg(F.sum("quotes").alias("n")).filter("n % 2 = 1").first()
    if unclosed:
        raise ValueError(f"a quoted field is never closed in {unclosed['_file']}")

    placed = lines.join(blocks.drop("quotes"), ["_file", "_block"])
    begun = F.col("_starts")[F.col("_open")]
    outside = (F.col("_odd") + F.col("_open")) % 2 == 0
    body = placed.filter(~(F.col("_blank") & outside) & (F.col("_in_file") + begun > 1))
    records = body.groupBy((F.col("_before") + begun - F.col("_header")).alias("_row")).agg(
        F.sort_array(F.collect_list(F.struct("_block", "_line", "value"))).alias("lines"))
    text = F.regexp_replace(F.array_join(F.col("lines.value"), "\n"), r"\r\z", "")
    parsed = records.select("_row", F.from_csv(text, CORPUS_CSV.toDDL(), _CSV_OPTIONS).alias("record"))
    return parsed.select("record.*", "_row")


def load_corpus_csv(spark: SparkSession, paths: str | list[str]) -> DataFrame:
    """The four typed columns of every record, never the header."""
    return read_corpus_csv(spark, paths).select(*CORPUS_CSV.fieldNames())


def assign_row_ids(loaded: DataFrame, after: int = 0) -> DataFrame:
    """Number records in load order from ``after`` + 1, as a serial primary key does."""
    return loaded.select((F.col("_row") + after).alias("id"), *CORPUS_CSV.fieldNames())


def with_class(records: DataFrame) -> DataFrame:
    """The same records; one without ``class_index`` stops the job with an error."""
    missing = F.raise_error(F.lit("corpus record without class_index")).cast("int")
    return records.withColumn("class_index", F.coalesce("class_index", missing))


def highest_id(corpus: DataFrame) -> int:
    return corpus.agg(F.max("id")).first()[0] or 0


def load_corpus(spark: SparkSession, paths: str | list[str], out_path: str | None = None,
                present: DataFrame | None = None) -> DataFrame:
    """Load CSV files into the corpus table with serial ids and its constraints.

    A NULL ``class_index`` stops the load with an error.  When ``out_path`` is
    given the table is written there (and read back); a failing record fails
    the write job, whose commit protocol leaves no output behind.  With the
    ``present`` corpus, its rows stay and new ids go on after its highest one.
    """
    records = with_class(read_corpus_csv(spark, paths))
    corpus = assign_row_ids(records, highest_id(present) if present else 0)
    if present:
        corpus = present.select(*corpus.columns).unionByName(corpus)
    if out_path is None:
        return corpus
    corpus.write.mode("errorifexists").parquet(out_path)
    return spark.read.parquet(out_path)
