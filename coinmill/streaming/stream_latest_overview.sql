-- Per asset, its latest cleaned quote (null time counts as newest, ties to highest id).
WITH clean AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT id, coin_id, symbol, name_,
           CAST(current_price AS DOUBLE) AS current_price, CAST(market_cap AS DOUBLE) AS market_cap,
           market_cap_rank, CAST(total_volume AS DOUBLE) AS total_volume,
           CAST(high_24h AS DOUBLE) AS high_24h, CAST(low_24h AS DOUBLE) AS low_24h,
           CAST(price_change_percentage_24h AS DOUBLE) AS price_change_percentage_24h,
           last_updated, ingestion_time,
           row_number() OVER (PARTITION BY coin_id, ingestion_time ORDER BY id) AS rn
    FROM market_raw)
  WHERE rn = 1 AND current_price > 0 AND market_cap > 0 AND market_cap_rank > 0
    AND total_volume > 0 AND high_24h > 0 AND low_24h > 0 AND coin_id IS NOT NULL)
SELECT coin_id, symbol, name_, current_price, market_cap, market_cap_rank, total_volume,
       price_change_percentage_24h, last_updated, id AS source_id
FROM (SELECT *, row_number() OVER (PARTITION BY coin_id ORDER BY last_updated DESC NULLS FIRST, id DESC) AS r
      FROM clean) WHERE r = 1
