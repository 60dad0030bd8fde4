"""Whole jobs that read, compute and publish: the KPI batch job, incremental
and partition-range maintenance, keyed state tables and exports."""
