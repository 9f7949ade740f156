-- Hourly price statistics per asset on event time, without quotes over two hours stale on landing.
WITH clean AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT id, coin_id, CAST(current_price AS DOUBLE) AS current_price, CAST(market_cap AS DOUBLE) AS market_cap,
           market_cap_rank, CAST(total_volume AS DOUBLE) AS total_volume,
           CAST(high_24h AS DOUBLE) AS high_24h, CAST(low_24h AS DOUBLE) AS low_24h,
           last_updated, ingestion_time,
           row_number() OVER (PARTITION BY coin_id, ingestion_time ORDER BY id) AS rn
    FROM market_raw)
  WHERE rn = 1 AND current_price > 0 AND market_cap > 0 AND market_cap_rank > 0
    AND total_volume > 0 AND high_24h > 0 AND low_24h > 0
    AND coin_id IS NOT NULL AND last_updated IS NOT NULL
    AND date_diff('microsecond', last_updated, ingestion_time) <= 2 * 3600000000)
SELECT coin_id, date_trunc('hour', last_updated) AS window_start, COUNT(*) AS n_quotes,
       MIN(current_price) AS min_price, MAX(current_price) AS max_price, AVG(current_price) AS avg_price,
       arg_min(current_price, (last_updated, id)) AS open_price,
       arg_max(current_price, (last_updated, id)) AS close_price
FROM clean GROUP BY coin_id, date_trunc('hour', last_updated)
