"""Batch jobs that modify a store. Each is safe to interrupt at any point and rerun."""
