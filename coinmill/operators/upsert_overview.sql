-- Published overview upserted with the fresh one, stamped at the last fact load.
WITH fresh AS (
  SELECT coin_id, symbol, name_, prices AS current_prices, market_cap, market_cap_rank,
         total_volume, price_change_percentage_24h, last_updated
  FROM (
    SELECT d.coin_id, d.symbol, d.name_, f.*,
           row_number() OVER (PARTITION BY d.coin_id
                              ORDER BY f.last_updated DESC NULLS FIRST, f.id DESC) AS rn
    FROM fact_market f JOIN asset_dim d ON f.dim_id = d.id)
  WHERE rn = 1),
stamp AS (SELECT MAX(ingestion_time) AS run_time FROM fact_market)
SELECT u.*, stamp.run_time AS refresh_time
FROM (SELECT * FROM fresh
      UNION ALL
      SELECT coin_id, symbol, name_, current_prices, market_cap, market_cap_rank,
             total_volume, price_change_percentage_24h, last_updated
      FROM overview_prior WHERE coin_id NOT IN (SELECT coin_id FROM fresh)) u, stamp
