"""Impute categories and brands that no rule resolves, using cached or new predictions."""
