"""Structured Streaming jobs that keep results current as raw lines land.

Sources are landing folders of Parquet files (new files are new arrivals,
taken oldest first).  Every job keeps its progress in a checkpoint folder,
so a stopped job resumes where it left off without losing or repeating rows.
"""
