"""newslens: news and text analytics as Spark DataFrame jobs.

Operators take and return DataFrames (or Columns); models are tables. Query
plans in ``newslens.plans`` bind the operators to a folder of Parquet tables.
"""

__all__ = ["functions", "sources", "operators", "plans", "streaming"]
