"""larder: catalogue, pricing, stock and receivables jobs for a wholesale grocer, on Spark.

Every job is a function from DataFrames to DataFrames (``larder.operators``), composed
into table-level jobs that read a folder of Parquet tables (``larder.plans``).
"""

__version__ = "0.1.0"
