"""DataFrame -> DataFrame jobs: enrichment, KPIs, reports, order and usage views."""
