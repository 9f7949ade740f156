-- Ten biggest gainers and losers by 24-hour change among overview assets.
WITH overview AS (
  SELECT coin_id, symbol, name_, prices AS current_prices, price_change_percentage_24h
  FROM (
    SELECT d.coin_id, d.symbol, d.name_, f.*,
           row_number() OVER (PARTITION BY d.coin_id
                              ORDER BY f.last_updated DESC NULLS FIRST, f.id DESC) AS rn
    FROM fact_market f JOIN asset_dim d ON f.dim_id = d.id)
  WHERE rn = 1),
eligible AS (
  SELECT * FROM overview
  WHERE price_change_percentage_24h IS NOT NULL AND NOT isnan(price_change_percentage_24h)),
ranked AS (
  SELECT 'gainer' AS side,
         CAST(row_number() OVER (ORDER BY price_change_percentage_24h DESC, coin_id) AS INTEGER) AS position,
         * FROM eligible
  UNION ALL
  SELECT 'loser',
         CAST(row_number() OVER (ORDER BY price_change_percentage_24h ASC, coin_id) AS INTEGER),
         * FROM eligible)
SELECT side, position, coin_id, symbol, name_, price_change_percentage_24h, current_prices
FROM ranked WHERE position <= 10
