"""Build and load the warehouse tables: house, post, amenity and the post_amenity bridge table."""
