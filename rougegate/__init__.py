"""rougegate: answer-quality checking for machine-generated answers, on Spark.

The library draws questions from a question-and-answer corpus, has a model
answer them, scores each answer against the human answer with ROUGE-L and
accepts, retries or rejects it, keeping tables of accepted answers, retry
history and call metrics.  Every step is a function over DataFrames so the
same code serves batch jobs and Structured Streaming micro-batches.

Sub-packages:

* ``functions``  column expressions and the two Arrow UDFs (LCS length and
  alignment) used by the scorer.
* ``sources``    corpus loading (CSV, parquet) and file-backed topics.
* ``operators``  message decoding and validation, scoring, routing,
  generation, keyed table merges and reports.
* ``plans``      multi-step batch jobs: the question feed and the quality loop.
* ``streaming``  the continuous jobs: worker, scorer and persisters.
"""

__all__ = ["__version__"]

__version__ = "0.1.0"
