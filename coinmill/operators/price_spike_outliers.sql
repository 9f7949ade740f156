-- Snapshots more than tenfold away from the asset's median price.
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
, keyed AS (SELECT * FROM clean WHERE coin_id IS NOT NULL),
med AS (SELECT coin_id, median(current_price) AS median_price FROM keyed GROUP BY coin_id)
SELECT k.id, k.coin_id, k.last_updated, k.current_price AS price, m.median_price,
       k.current_price / m.median_price AS ratio
FROM keyed k JOIN med m USING (coin_id)
WHERE k.current_price > 10 * m.median_price OR k.current_price < m.median_price / 10
