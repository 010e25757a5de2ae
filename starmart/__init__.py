"""starmart: turn flat retail liquor-sales records into a queryable star schema on Spark.

Subpackages:

* ``functions``  - column-level parsers and calendar helpers (pure Spark expressions).
* ``sources``    - typing the staged extract, splitting raw CSV deliveries, sinks and catalog.
* ``operators``  - reusable relational building blocks (dedup, star join, sketches, graphs).
* ``plans``      - the jobs: star build, analyst reports, data-quality reports, histories,
                   incremental loads and forecasts.
* ``streaming``  - Structured Streaming jobs over arriving CSV deliveries.
"""

__version__ = "0.1.0"
