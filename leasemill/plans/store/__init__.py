"""Storage for scraped records: the listing store, its history, and the document collection that precedes it."""
