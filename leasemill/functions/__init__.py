"""Column expressions: cleaning, value parsing, text, URLs and HTML selectors."""
