"""General-purpose, skew-resistant DataFrame operators for ordered, interval and spatial data."""
