"""Product identity resolution: find URLs that refer to the same product."""
