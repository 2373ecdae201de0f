"""stormlens: analytics over social-media posts written during emergencies, on Spark.

The package reads raw nested posts, cleans and prepares them, reports on them and
labels them for a text classifier.  Every operator is a DataFrame function built from
Spark SQL expressions and MLlib stages, so Catalyst plans the work and it runs on any
cluster size.

Layout:

- ``functions``  Column builders (timestamps, places, text, labels).
- ``operators``  ``DataFrame -> DataFrame`` transformations (cleaning, preparation,
  reports, features, metrics, de-duplication).
- ``sources``    Readers and writers for posts tables and raw JSON lines.
- ``plans``      Whole jobs that take ``(spark, data_dir)`` and return a DataFrame.
- ``streaming``  Structured Streaming jobs with exactly-once sinks.
"""

__version__ = "0.1.0"
