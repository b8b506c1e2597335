"""Ready-made jobs over the layoff tables.

Every public job function takes ``(spark, folder)``, where ``folder`` holds the
input tables as ``<name>.parquet``, and returns a DataFrame.
"""
