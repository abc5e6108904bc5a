"""Skew-resistant table operators that stay distributed when one key holds a large share of the rows."""
