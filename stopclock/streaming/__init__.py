"""Structured Streaming jobs: the collector, live marts, alerts and vehicle status.

Predictions can arrive days late and must still be processed, so a watermark that drops late data is not an option.
State that grows over time is therefore stored in date-partitioned tables, and each micro-batch rewrites only the
affected partitions.
"""
