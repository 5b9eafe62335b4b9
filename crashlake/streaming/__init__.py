"""Structured Streaming jobs over the incident topic.

The topic is read with Spark's Kafka source in production, or as a folder of
archived topic files (``readStream.parquet``) for replays and backfills. Both
give the same columns, so the jobs do not care which one feeds them.
"""
