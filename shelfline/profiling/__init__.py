"""Profiling reports for seller data and taxonomy coverage."""
