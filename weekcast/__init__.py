"""weekcast: weekly vehicle-demand features and forecasts on Spark.

The package turns raw dealer orders, sales quotes, price lists, weekly stock and
market credit rates into weekly series per vehicle model, builds calendar-aligned
lag features, and compares, tunes, scores and evaluates regression models over
several lengths of history.  Every step is a lazy Spark DataFrame transformation
or an MLlib job; only fitted parameters and per-fold scores reach the driver.

Layout:
    sources    declared schemas, table readers, file ingest and export
    functions  column expressions: week floors, calendar fields, metrics
    operators  DataFrame -> DataFrame steps: weekly tables, lags, as-of lists,
               data-quality reports, sketches, versioned tables
    plans      composed jobs: feature table, splits, training, run log
    streaming  Structured Streaming forms of the weekly counters and checks
    jobs       one function per named job, taking (spark, base_dir)
"""

__version__ = "0.1.0"
