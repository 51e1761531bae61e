"""loglens: web-server access-log and text analytics on Spark.

Subpackages: ``functions`` (column expressions), ``operators`` (DataFrame
operators), ``sources`` (text and table I/O), ``plans`` (queries and jobs over
a dataset folder) and ``streaming`` (Structured Streaming jobs).
"""

__version__ = "0.1.0"
