"""quotesense: market-quote and news-sentiment analytics on Apache Spark.

The package is organised by role:

* ``sources``   -- reading and writing the feeds (tables, topics, history, serving tables)
* ``functions`` -- reusable column expressions (time parsing, sentiment, statistics)
* ``operators`` -- DataFrame-to-DataFrame building blocks (bars, index, joins, reports)
* ``plans``     -- runnable jobs that read the stored tables from a folder and return results
* ``streaming`` -- Structured Streaming jobs over the live feeds

``quotesense.jobs.available_jobs()`` lists every runnable job, and
``python -m quotesense run JOB DATA_DIR OUTPUT`` runs one from the command line.
"""

__version__ = "0.1.0"
