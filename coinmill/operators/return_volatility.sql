-- Mean, spread and largest move of snapshot returns per asset.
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
, r AS (SELECT coin_id, current_price / lag(current_price) OVER w - 1 AS ret
        FROM snaps WINDOW w AS (PARTITION BY coin_id ORDER BY last_updated, id))
SELECT coin_id, COUNT(ret) AS n_returns, AVG(ret) AS mean_return, STDDEV_SAMP(ret) AS return_stddev,
       MAX(abs(ret)) AS max_abs_return
FROM r WHERE ret IS NOT NULL GROUP BY coin_id
