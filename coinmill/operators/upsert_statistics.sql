-- Published statistics upserted with fresh ones, stamped at the last fact load.
WITH fresh AS (
  SELECT d.coin_id, d.symbol, d.name_,
         AVG(f.prices) AS average_price, AVG(f.total_volume) AS average_volume,
         MAX(f.prices) AS highest_price, MIN(f.prices) AS lowest_price,
         AVG(f.market_cap) AS average_market_cap, STDDEV_SAMP(f.prices) AS price_volatility
  FROM fact_market f JOIN asset_dim d ON f.dim_id = d.id
  GROUP BY d.coin_id, d.symbol, d.name_),
stamp AS (SELECT MAX(ingestion_time) AS run_time FROM fact_market)
SELECT u.*, stamp.run_time AS refresh_time
FROM (SELECT * FROM fresh
      UNION ALL
      SELECT coin_id, symbol, name_, average_price, average_volume, highest_price,
             lowest_price, average_market_cap, price_volatility
      FROM statistics_prior WHERE coin_id NOT IN (SELECT coin_id FROM fresh)) u, stamp
