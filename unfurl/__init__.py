"""unfurl: nested JSON exports from business-system APIs turned into clean relational tables on Spark.

The package is a set of composable ``DataFrame -> DataFrame`` operators (``unfurl.operators``),
column expressions (``unfurl.functions``), readers (``unfurl.sources``), writers (``unfurl.sinks``),
ready-made jobs over a landing zone of API responses (``unfurl.plans``) and their streaming
counterparts (``unfurl.streaming``).
"""

__version__ = "0.1.0"
