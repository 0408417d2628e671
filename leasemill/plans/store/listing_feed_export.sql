SELECT *, scraped_at::DATE AS scrape_date
FROM raw_listings
