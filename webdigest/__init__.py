"""webdigest: a Spark-native news pipeline.

Web pages are crawled from a fetch snapshot, landed in an object-store inbox
under their content hash, turned into text, extracted into structured news
records by a language model, loaded into a ``news`` table, archived, and
summarised into newsletters.  A monitoring stream keeps running counters of
landed files and lines and publishes them to a topic; a status view reads the
topic back.

Every operator is a ``DataFrame -> DataFrame`` function built on Spark SQL.
Python runs only inside Arrow-batched helpers for HTML parsing, URL
resolution, JSON validation and model calls.  ``webdigest.plans`` holds the
runnable jobs, each taking ``(spark, tables_dir)``.
"""

__version__ = "0.1.0"
