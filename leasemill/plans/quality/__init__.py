"""Data quality: constraint violations, and the effects of cleaning and tagging rules on dirty input."""
