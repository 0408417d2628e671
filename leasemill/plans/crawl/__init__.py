"""Jobs that extract listing records from stored web pages and report on the crawls that fetched them."""
