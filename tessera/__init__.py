"""tessera: financial panel, trade and quote analytics as Spark DataFrame jobs.

Every job is a plain function from tables to a ``DataFrame``.  The library
never collects data to the driver except for model-sized results; all work is
expressed with Spark SQL expressions, windows, joins and aggregations, with
Arrow-batched pandas functions only where a per-group numerical solver is
needed.

Subpackages:

* ``sources``   - reading the input tables, CSV/Parquet stores, JDBC pulls,
                  fixed-width text and catalog tables.
* ``functions`` - column expressions (returns, dates, bond and option math).
* ``operators`` - reusable DataFrame operators (rolling windows, calendar
                  lags, as-of and interval joins, weighted averages,
                  quantile breakpoints, grouped regressions).
* ``plans``     - the analytics jobs, one module per family.
* ``streaming`` - Structured Streaming jobs over arriving tick files.
"""

__all__ = ["__version__"]
__version__ = "0.1.0"
