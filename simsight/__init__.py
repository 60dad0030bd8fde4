"""simsight: Spark jobs for eSIM order, activation and data-usage analytics.

Raw orders, activation attempts and usage sessions come in; daily and device
KPIs, reports, data-quality tables, order- and customer-level views, streaming
tables and synthetic load-test tables go out. Every job is a lazy DataFrame
plan, so Catalyst prunes columns, pushes filters into the scans and chooses
the join and aggregation strategies.
"""

__version__ = "0.1.0"
