"""Single-pass cleaning of raw listings from all sellers into the 70-column staging schema."""
