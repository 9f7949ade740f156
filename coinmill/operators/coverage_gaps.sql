-- Consecutive snapshots of an asset more than six hours apart.
WITH clean AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT id, coin_id, symbol, name_,
           CAST(current_price AS DOUBLE) AS current_price, CAST(market_cap AS DOUBLE) AS market_cap,
           market_cap_rank, CAST(total_volume AS DOUBLE) AS total_volume,
           CAST(high_24h AS DOUBLE) AS high_24h, CAST(low_24h AS DOUBLE) AS low_24h,
           CAST(price_change_24h AS DOUBLE) AS price_change_24h,
           CAST(price_change_percentage_24h AS DOUBLE) AS price_change_percentage_24h,
           ath, ath_date, last_updated, ingestion_time,
           row_number() OVER (PARTITION BY coin_id, ingestion_time ORDER BY id) AS rn
    FROM market_raw)
  WHERE rn = 1 AND current_price > 0 AND market_cap > 0 AND market_cap_rank > 0
    AND total_volume > 0 AND high_24h > 0 AND low_24h > 0),
snaps AS (SELECT * FROM clean WHERE coin_id IS NOT NULL AND last_updated IS NOT NULL)
SELECT coin_id, gap_start, last_updated AS gap_end,
       CAST(date_diff('microsecond', gap_start, last_updated) AS DOUBLE) / 3600000000.0 AS gap_hours
FROM (SELECT coin_id, last_updated, lag(last_updated) OVER w AS gap_start, lag(id) OVER w AS prev_id
      FROM snaps WINDOW w AS (PARTITION BY coin_id ORDER BY last_updated, id))
WHERE prev_id IS NOT NULL AND date_diff('microsecond', gap_start, last_updated) > 6 * 3600000000
