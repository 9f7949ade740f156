-- Cast, then keep the first row per asset and batch, then range-check.
WITH cast_rows AS (
  SELECT id, coin_id, symbol, name_,
         CAST(current_price AS DOUBLE) AS current_price,
         CAST(market_cap AS DOUBLE) AS market_cap,
         market_cap_rank,
         CAST(total_volume AS DOUBLE) AS total_volume,
         CAST(high_24h AS DOUBLE) AS high_24h,
         CAST(low_24h AS DOUBLE) AS low_24h,
         CAST(price_change_24h AS DOUBLE) AS price_change_24h,
         CAST(price_change_percentage_24h AS DOUBLE) AS price_change_percentage_24h,
         ath, ath_date, last_updated, ingestion_time,
         row_number() OVER (PARTITION BY coin_id, ingestion_time ORDER BY id) AS rn
  FROM market_raw)
SELECT * EXCLUDE (rn) FROM cast_rows
WHERE rn = 1
  AND current_price > 0 AND NOT isnan(current_price)
  AND market_cap > 0 AND NOT isnan(market_cap)
  AND market_cap_rank > 0
  AND total_volume > 0 AND NOT isnan(total_volume)
  AND high_24h > 0 AND NOT isnan(high_24h)
  AND low_24h > 0 AND NOT isnan(low_24h)
