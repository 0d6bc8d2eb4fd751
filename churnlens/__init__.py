"""Subscription churn and retention analytics on Apache Spark.

The package turns landed billing-system customer extracts into a validated star
schema and answers retention questions over it: churn rates, revenue at risk,
filter-aware report measures, exploratory statistics, what-if tables and a
dashboard over account records.  Every job is a DataFrame program: Spark plans,
partitions and shuffles the work, so the same code runs on a laptop or a cluster.

Sub-packages:

* ``sources``   readers and writers (extracts, star tables, CSV exports)
* ``functions`` column expressions (cleaning, derived columns, formatting)
* ``operators`` reusable DataFrame operators (current versions, surrogate keys,
  sized joins, integrity checks, the measure engine, statistics)
* ``plans``     the jobs and queries, each a function of ``(spark, data_dir)``
* ``streaming`` Structured Streaming ingestion and live KPIs
"""

__version__ = "0.1.0"
