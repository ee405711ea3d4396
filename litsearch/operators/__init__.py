"""DataFrame -> DataFrame steps: ingest, flat rendering, search and audits."""
