"""touchback: American-football analytics as composable Spark DataFrame jobs.

Modules:

* ``sources``   typed scans of the landed tables and writes into the lake.
* ``functions`` ``Column`` builders for play features, labels and text cleaning.
* ``operators`` ``DataFrame -> DataFrame`` building blocks (dedupe, features,
  game summaries, player statistics, valuation, metrics, splits, props).
* ``models``    MLlib fits for the cover models and the logistic baseline.
* ``streaming`` Structured Streaming jobs over the play feed and saved pages.
* ``plans``     end-to-end jobs taking ``(spark, data_root)``.
"""

__version__ = "0.1.0"
