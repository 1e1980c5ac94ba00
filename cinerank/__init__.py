"""cinerank: rating analytics and movie recommendation on Apache Spark.

The package cleans raw rating, movie, tag and link exports into typed tables,
splits ratings by time, ranks movies by popularity, trains and tunes
alternating-least-squares factor models with ``pyspark.ml``, exports top-k
lists for every user, and serves a stream of rating messages with
personalised or popular lists.  Every function takes and returns Spark
DataFrames; the caller owns the session, the paths and connection options.

Sub-packages:

* ``functions``  - column expressions shared by batch and streaming code
* ``sources``    - scans, ingest of raw lines, table and connector sinks
* ``operators``  - relational building blocks (split, popularity, statistics,
  factor models, recommendation, similarity, sketches)
* ``plans``      - whole jobs that read stored tables and write results
* ``streaming``  - Structured Streaming jobs over the rating topic
"""

__version__ = "0.1.0"
