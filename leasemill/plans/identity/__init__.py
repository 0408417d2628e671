"""Entity resolution for houses, postings and posters."""
