"""DataFrame-to-DataFrame operators: ingest, statistics, words."""
