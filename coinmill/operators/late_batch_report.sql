-- Per bronze batch: the newest quote, its lag behind landing in hours, and whether it exceeds a day.
SELECT ingestion_time, COUNT(*) AS n_rows, COUNT(last_updated) AS n_dated,
       MAX(last_updated) AS newest_quote,
       date_diff('microsecond', MAX(last_updated), ingestion_time) / 3600000000.0 AS lag_hours,
       COALESCE(date_diff('microsecond', MAX(last_updated), ingestion_time) / 3600000000.0 > 24, false) AS late
FROM market_raw GROUP BY ingestion_time
