"""Readers and writers: raw feeds (Parquet or CSV), stored tables, previews."""

from simsight.sources.raw import load_activations, load_orders, load_usage, read_raw
from simsight.sources.csv import read_csv, write_csv
from simsight.sources.tables import (
    overwrite_table,
    preview,
    read_table,
)

__all__ = [
    "load_activations",
    "load_orders",
    "load_usage",
    "overwrite_table",
    "preview",
    "read_csv",
    "read_raw",
    "read_table",
    "write_csv",
]
