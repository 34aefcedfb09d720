"""The named jobs, each a function of (spark, data_dir), with SQL statements of their results beside them."""
