-- Facts under their asset's current identity (inner join on dim_id = id).
SELECT f.id, f.bronze_id, f.dim_id, d.coin_id, d.symbol, d.name_, f.prices, f.market_cap,
       f.market_cap_rank, f.total_volume, f.price_change_percentage_24h, f.last_updated,
       f.ingestion_time
FROM fact_market f JOIN asset_dim d ON f.dim_id = d.id
