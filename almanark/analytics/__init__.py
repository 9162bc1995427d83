"""Analytics on the raw log and the data models."""
