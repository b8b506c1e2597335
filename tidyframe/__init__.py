"""tidyframe: clean messy layoff-report tables and explore them with Spark.

The library is a set of DataFrame-to-DataFrame operators (``tidyframe.operators``),
column expressions (``tidyframe.functions``), table sources and sinks
(``tidyframe.sources``), ready-made jobs over the layoff tables
(``tidyframe.plans``) and incremental jobs over the report feed
(``tidyframe.streaming``).  Everything runs as Spark SQL plans: no Python UDF sits
in a hot path and nothing is collected to the driver.
"""

__version__ = "0.1.0"
