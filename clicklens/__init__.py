"""clicklens: clickstream analytics for an online shop, built on Spark DataFrames.

The package turns a raw log of user actions into sessions, selects cohorts of
sessions from task criteria, reports session duration and depth, draws
repeatable stratified samples, ranks product categories, measures page-to-page
conversion and counts ad clicks on a stream.

Layout:

* ``sources``   -- readers with declared schemas (no inference) and the dump reader.
* ``functions`` -- column expressions shared by the operators (strict parsing,
  id lists, half-up ratios, session buckets).
* ``operators`` -- ``DataFrame -> DataFrame`` building blocks.
* ``sinks``     -- output tables with per-task replacement, text exports.
* ``plans``     -- end-to-end jobs and the named queries over a data folder.
* ``streaming`` -- the ad-click stream: parsing, windowed counts, restartable job.
"""

__all__ = ["__version__"]

__version__ = "0.1.0"
