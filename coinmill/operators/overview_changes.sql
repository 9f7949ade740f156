-- Classify each asset of a refresh by comparing published and fresh overviews.
WITH fresh AS (
  SELECT coin_id, symbol, name_, prices AS current_prices, market_cap, market_cap_rank,
         total_volume, price_change_percentage_24h, last_updated
  FROM (
    SELECT d.coin_id, d.symbol, d.name_, f.*,
           row_number() OVER (PARTITION BY d.coin_id
                              ORDER BY f.last_updated DESC NULLS FIRST, f.id DESC) AS rn
    FROM fact_market f JOIN asset_dim d ON f.dim_id = d.id)
  WHERE rn = 1)
SELECT COALESCE(o.coin_id, n.coin_id) AS coin_id,
       CASE WHEN o.coin_id IS NULL THEN 'new'
            WHEN n.coin_id IS NULL THEN 'kept'
            WHEN o.symbol IS DISTINCT FROM n.symbol OR o.name_ IS DISTINCT FROM n.name_ THEN 'renamed'
            WHEN o.current_prices IS DISTINCT FROM n.current_prices
              OR o.market_cap IS DISTINCT FROM n.market_cap
              OR o.market_cap_rank IS DISTINCT FROM n.market_cap_rank
              OR o.total_volume IS DISTINCT FROM n.total_volume
              OR o.price_change_percentage_24h IS DISTINCT FROM n.price_change_percentage_24h
              OR o.last_updated IS DISTINCT FROM n.last_updated THEN 'changed'
            ELSE 'unchanged' END AS change,
       o.current_prices AS old_price, n.current_prices AS new_price
FROM overview_prior o FULL OUTER JOIN fresh n ON o.coin_id = n.coin_id
