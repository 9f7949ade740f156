-- Per asset and day: snapshot count and price, volume and cap statistics.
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
SELECT coin_id, CAST(last_updated AS DATE) AS day, COUNT(*) AS n_snapshots,
       AVG(current_price) AS avg_price, MAX(current_price) AS max_price, MIN(current_price) AS min_price,
       STDDEV_SAMP(current_price) AS price_stddev, AVG(total_volume) AS avg_volume,
       AVG(market_cap) AS avg_market_cap
FROM snaps GROUP BY coin_id, CAST(last_updated AS DATE)
