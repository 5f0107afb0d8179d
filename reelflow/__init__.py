"""reelflow: recommendation and user-activity analytics on Spark.

The package turns a movie service's raw data into tables and reports:

* ``sources``    -- raw data drops (``::`` files and a posters CSV), the event
  topic, CSV export, snapshots and versioned table publishing.
* ``functions``  -- column expressions shared by the jobs (text cleaning,
  JSON decoding, time formatting, vector arithmetic, seeded hashing).
* ``operators``  -- ``DataFrame -> DataFrame`` building blocks: event
  decoding, dashboard analytics, catalog search, model training, nearest
  neighbour search, recommendations and table maintenance.
* ``plans``      -- runnable jobs ``job(spark, data_dir)`` that read the
  service tables from a folder of Parquet files and return a DataFrame.
* ``streaming``  -- Structured Streaming jobs over the event topic.
"""

__all__ = ["functions", "operators", "sources", "plans", "streaming"]
