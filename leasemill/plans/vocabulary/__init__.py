"""Text analysis of descriptions: tokens, phrases, and suggestions for the amenity dictionary."""
