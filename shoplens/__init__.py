"""shoplens: clickstream, ad, recommendation, text and model analytics on Spark.

Every job is a function from DataFrames (or a table folder) to DataFrames, so
Catalyst plans each result as one query: filters reach the Parquet scan, only
needed columns are read, aggregations combine map-side, and skewed joins are
split by adaptive query execution.
"""

__version__ = "0.1.0"
