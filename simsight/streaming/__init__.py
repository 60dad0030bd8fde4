"""Structured Streaming jobs over the raw feeds.

Sources are folders of Parquet files (new files are new data); every job
keeps its progress in a checkpoint under the shared folder, so a restart
resumes without losing or repeating rows. Event-time operators use
watermarks to bound their state.
"""
