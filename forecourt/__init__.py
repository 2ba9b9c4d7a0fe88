"""forecourt: car-dealership sales analytics on Spark.

The package turns a flat, dirty feed of car sales into checked relational
models (a snowflake model and a priced-car model), and answers pricing,
customer, data-quality and forecasting questions over them.  Every job is a
Spark DataFrame plan: the heavy work runs in the executors, and nothing is
pulled through the driver apart from small, bounded summaries.

Layout:

* ``sources``   - reading the feed tables and raw CSV export lines
* ``functions`` - column expressions (text parsing, money, dates, phones)
* ``operators`` - reusable DataFrame operators (latest row per key, dense
  surrogate keys, integrity checks, quantiles, connected components, ...)
* ``plans``     - the dealership jobs built from those pieces
* ``streaming`` - Structured Streaming versions of the feed jobs
"""

__all__ = ["session"]
