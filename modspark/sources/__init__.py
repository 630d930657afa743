"""Typed reads of the moderation tables, broker decoding, sinks and upserts."""
