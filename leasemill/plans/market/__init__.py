"""Reports on the rental market: supply, rents, amenities, posters and how they change over time."""
