"""Data tests for the staging table and the marts."""
