"""courtside: rate basketball players and pick national-team rosters with Spark.

The package is a set of DataFrame functions that compose with
``DataFrame.transform``:

* ``sources``   – typed table readers, sheet loaders, HTML extraction from a
  stored crawl, and the table writers.
* ``functions`` – Column expressions (heights, birth dates, ratios, clamps).
* ``operators`` – features, linear scoring, calibration, selection, player
  cleaning, audits and the league-file records.
* ``plans``     – end-to-end jobs over a table folder: raw ratings, rosters,
  page ingestion and the league export.
* ``streaming`` – the statistics page load as a Structured Streaming query.
"""

__version__ = "0.1.0"
