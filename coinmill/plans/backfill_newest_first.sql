-- Every cleaned, named row with its asset's last-landed names and its year's run number.
WITH ranked AS (
  SELECT *, row_number() OVER (PARTITION BY coin_id, ingestion_time ORDER BY id) AS rn
  FROM market_raw),
cleaned AS (
  SELECT * FROM ranked
  WHERE rn = 1 AND current_price > 0 AND market_cap > 0 AND market_cap_rank > 0
    AND total_volume > 0 AND high_24h > 0 AND low_24h > 0
    AND coin_id IS NOT NULL AND symbol IS NOT NULL AND name_ IS NOT NULL),
years AS (
  SELECT year, row_number() OVER (ORDER BY year DESC) AS run
  FROM (SELECT DISTINCT year(ingestion_time) AS year FROM market_raw)),
names AS (SELECT coin_id, arg_max(symbol, id) AS symbol, arg_max(name_, id) AS name_
          FROM cleaned GROUP BY coin_id)
SELECT c.id AS bronze_id, CAST(y.run AS INTEGER) AS run, c.coin_id, n.symbol, n.name_,
       CAST(c.current_price AS DOUBLE) AS prices
FROM cleaned c JOIN years y ON year(c.ingestion_time) = y.year JOIN names n USING (coin_id)
