WITH last_visits AS (
    SELECT ingest_seq, city, date_trunc('month', scraped_at)::DATE AS month_start
    FROM raw_listings
    WHERE posting_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY posting_id, month_start ORDER BY scraped_at DESC, ingest_seq DESC) = 1
),
medians AS (
    SELECT city, month_start, count(*) AS n_postings, median(stated_rent::DOUBLE) AS median_rent
    FROM last_visits
    JOIN stated_rents USING (ingest_seq)
    WHERE city IS NOT NULL AND stated_rent > 0
    GROUP BY city, month_start
)
SELECT this.*, this.median_rent / previous.median_rent AS ratio_to_previous
FROM medians AS this
LEFT JOIN medians AS previous
  ON previous.city = this.city AND previous.month_start + INTERVAL 1 MONTH = this.month_start
