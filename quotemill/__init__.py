"""Price-bar ingestion, cleaning, analytics, forecasting and serving on Apache Spark.

``functions`` contains column expressions, ``operators`` and ``forecasting`` contain DataFrame
transformations, ``sources`` handles storage I/O, ``plans`` and ``streaming`` compose these into
jobs, and ``queries`` runs each job against a directory of Parquet tables.
"""

__version__ = "0.2.0"
