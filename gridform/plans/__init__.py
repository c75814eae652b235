"""Queries: one function of (spark, data_dir) per published dataset or
report.  Each returns a DataFrame; reference SQL for a query, where one can
state its result, sits beside it in ``plans/sql/<query>.sql``."""
