"""Readers and writers for feed responses, timetable archives, Parquet tables and the store."""
