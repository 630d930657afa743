"""modspark: content-moderation and trust-and-safety analytics on Apache Spark.

The package turns raw content, chat and review tables (or streams) into
moderation decisions, user reputation, review queues and the hourly, SLA,
risk, model-quality and alerting reports a trust-and-safety team runs.

Layout
------
``functions``  column-expression building blocks (text rules, time helpers)
``operators``  ``DataFrame -> DataFrame`` moderation operators
``sources``    typed table reads, broker decoding, sinks and upserts
``plans``      whole jobs of ``(spark, base_dir)`` that read tables and return results
``streaming``  Structured Streaming versions of the content and chat flows
"""

__version__ = "0.1.0"
