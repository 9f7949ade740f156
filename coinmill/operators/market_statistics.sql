-- Per-asset price, volume and market-cap statistics over the whole star.
SELECT d.coin_id, d.symbol, d.name_,
       AVG(f.prices) AS average_price,
       AVG(f.total_volume) AS average_volume,
       MAX(f.prices) AS highest_price,
       MIN(f.prices) AS lowest_price,
       AVG(f.market_cap) AS average_market_cap,
       STDDEV_SAMP(f.prices) AS price_volatility
FROM fact_market f JOIN asset_dim d ON f.dim_id = d.id
GROUP BY d.coin_id, d.symbol, d.name_
