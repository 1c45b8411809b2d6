"""tidepool: streaming ingestion and web-analytics jobs on Spark DataFrames.

Messages (Avro or JSON, read from topic archives or a Kafka source) and landing files go
in; catalog tables, dead-letter tables, audit rows and JSON documents come out.  Every
job is a Spark DataFrame or Structured Streaming plan, so the same code runs on a laptop
and on a cluster.
"""

__all__ = ["__version__"]
__version__ = "0.1.0"
