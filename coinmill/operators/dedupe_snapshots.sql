-- First-landed bronze row per (coin_id, ingestion_time); null coin_id is one group.
SELECT id, coin_id, symbol, name_, current_price, market_cap, market_cap_rank, total_volume,
       high_24h, low_24h, price_change_24h, price_change_percentage_24h, ath, ath_date,
       last_updated, ingestion_time
FROM (SELECT *, row_number() OVER (PARTITION BY coin_id, ingestion_time ORDER BY id) AS rn
      FROM market_raw)
WHERE rn = 1
