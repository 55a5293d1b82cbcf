"""Query plans: each function takes (spark, root), root being a folder of the
news data set's Parquet tables, and returns the query's DataFrame."""
