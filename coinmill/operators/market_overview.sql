-- Latest fact per asset: null time first, then newest time, then highest fact id.
SELECT coin_id, symbol, name_, prices AS current_prices, market_cap, market_cap_rank,
       total_volume, price_change_percentage_24h, last_updated
FROM (
  SELECT d.coin_id, d.symbol, d.name_, f.*,
         row_number() OVER (PARTITION BY d.coin_id
                            ORDER BY f.last_updated DESC NULLS FIRST, f.id DESC) AS rn
  FROM fact_market f JOIN asset_dim d ON f.dim_id = d.id)
WHERE rn = 1
