"""Readers and writers for input tables, CSV deliveries, the listing topic and job-managed tables."""
