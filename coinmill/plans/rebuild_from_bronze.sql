-- Statistics of a star rebuilt from bronze alone.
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
named AS (SELECT * FROM clean WHERE coin_id IS NOT NULL AND symbol IS NOT NULL AND name_ IS NOT NULL),
latest AS (SELECT coin_id, arg_max(symbol, id) AS symbol, arg_max(name_, id) AS name_ FROM named GROUP BY coin_id)
SELECT n.coin_id, l.symbol, l.name_, AVG(n.current_price) AS average_price,
       AVG(n.total_volume) AS average_volume, MAX(n.current_price) AS highest_price,
       MIN(n.current_price) AS lowest_price, AVG(n.market_cap) AS average_market_cap,
       STDDEV_SAMP(n.current_price) AS price_volatility
FROM named n JOIN latest l USING (coin_id)
GROUP BY n.coin_id, l.symbol, l.name_
