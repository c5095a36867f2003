"""kbgram: next-word knowledge bases from trigram corpora, built on Spark.

The library turns raw 3-gram corpus lines (``w1 w2 w3 TAB year TAB match_count
TAB ...``) and a stop list into a ranked table that scores each word given the
two words before it, and answers auto-complete requests against that table.

Sub-packages:

* ``kbgram.sources``   - readers and writers for corpus lines, stage files,
  scored lines and the knowledge-base text layout.
* ``kbgram.functions`` - column expressions (line parsing, number checks,
  the interpolated score) shared by every job.
* ``kbgram.operators`` - DataFrame -> DataFrame building blocks: cleaning,
  counting, scoring, ranking, evaluation and reports.
* ``kbgram.plans``     - whole jobs over a folder of tables, each a function of
  ``(spark, data_dir)`` returning a DataFrame.
* ``kbgram.streaming`` - Structured Streaming versions of the jobs that must
  stay current while corpus files and requests keep arriving.
"""

__version__ = "0.1.0"
