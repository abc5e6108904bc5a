"""The star schema built from the staging table, with its incremental merges and metrics."""
