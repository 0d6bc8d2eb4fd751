"""Jobs and queries.  Each public query is a function of ``(spark, data_dir)``."""
