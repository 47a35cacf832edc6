"""tillscope: retail customer lifecycle and campaign analytics on Spark.

The library turns a grocery chain's loyalty-card purchase log and its side tables
(catalog, demographics, campaigns, coupons, redemptions and promotion flags) into
a clean transaction fact, a star schema, RFM scores, churn thresholds, monthly
customer snapshots, dashboard measures and campaign and promotion lift.

Layout:

* ``tillscope.sources``   - declared schemas, readers and writers of the tables.
* ``tillscope.functions`` - column expressions and distributed helpers (exact
  ranks and quantiles, bounded broadcasts, safe division).
* ``tillscope.operators`` - ``DataFrame -> DataFrame`` building blocks.
* ``tillscope.plans``     - jobs of ``(spark, data_dir)`` that read the raw tables,
  run the operators and, where a job owns a table, write it.
* ``tillscope.streaming`` - incremental and streaming maintenance of the tables.
"""

from tillscope.config import RetailConfig, DEFAULT_CONFIG

__all__ = ["RetailConfig", "DEFAULT_CONFIG"]
