-- The asset dimension after a type-1 upsert from the cleaned snapshots.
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
run AS (SELECT MAX(ingestion_time) AS run_time FROM market_raw),
cur_dim AS (SELECT id, coin_id, symbol, name_ FROM (
              SELECT *, row_number() OVER (PARTITION BY coin_id ORDER BY id) AS rn FROM asset_dim) WHERE rn = 1),
latest AS (SELECT coin_id, arg_max(symbol, id) AS symbol, arg_max(name_, id) AS name_, MIN(id) AS first_id
           FROM named GROUP BY coin_id),
new_dim AS (
  SELECT c.id, c.coin_id, COALESCE(l.symbol, c.symbol) AS symbol, COALESCE(l.name_, c.name_) AS name_
  FROM cur_dim c LEFT JOIN latest l USING (coin_id)
  UNION ALL
  SELECT (SELECT COALESCE(MAX(id), 0) FROM asset_dim) + l.first_id,
         l.coin_id, l.symbol, l.name_
  FROM latest l WHERE l.coin_id NOT IN (SELECT coin_id FROM cur_dim WHERE coin_id IS NOT NULL))
SELECT id, coin_id, symbol, name_ FROM new_dim
