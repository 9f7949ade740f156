-- One statistic per asset over the whole star.
SELECT d.coin_id, d.symbol, d.name_, AVG(f.market_cap) AS average_market_cap
FROM fact_market f JOIN asset_dim d ON f.dim_id = d.id
GROUP BY d.coin_id, d.symbol, d.name_
