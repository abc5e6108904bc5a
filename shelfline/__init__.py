"""Shelfline: a Spark pipeline that builds a tested price warehouse from scraped shop listings."""

__version__ = "0.1.0"
