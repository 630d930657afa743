"""Structured Streaming versions of the content and chat flows.

Every stream reads a file source (or any source with the same schema, such
as Kafka decoded with the same expressions), keeps its progress in a
checkpoint folder and writes through ``foreachBatch`` into tables partitioned
by batch id, so a replayed batch overwrites exactly what it wrote before.
"""
