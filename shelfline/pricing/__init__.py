"""Price monitoring over the scrape history."""
