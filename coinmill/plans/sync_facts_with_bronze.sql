-- One fact for each cleaned, named row, under its asset's last-landed names.
WITH ranked AS (
  SELECT *, row_number() OVER (PARTITION BY coin_id, ingestion_time ORDER BY id) AS rn
  FROM market_raw),
due AS (
  SELECT * FROM ranked
  WHERE rn = 1 AND current_price > 0 AND market_cap > 0 AND market_cap_rank > 0
    AND total_volume > 0 AND high_24h > 0 AND low_24h > 0
    AND coin_id IS NOT NULL AND symbol IS NOT NULL AND name_ IS NOT NULL),
names AS (SELECT coin_id, arg_max(symbol, id) AS symbol, arg_max(name_, id) AS name_
          FROM due GROUP BY coin_id),
kept AS (SELECT bronze_id, MIN(id) AS kept_id FROM fact_market GROUP BY bronze_id)
SELECT d.id AS bronze_id, k.kept_id, d.coin_id, n.symbol, n.name_,
       CAST(d.current_price AS DOUBLE) AS prices, CAST(d.market_cap AS DOUBLE) AS market_cap,
       CAST(d.total_volume AS DOUBLE) AS total_volume, d.last_updated
FROM due d JOIN names n USING (coin_id) LEFT JOIN kept k ON k.bronze_id = d.id
