-- When each asset first and last appeared in bronze, how often, and whether the dimension knows it.
SELECT r.coin_id, MIN(ingestion_time) AS first_seen, MAX(ingestion_time) AS last_seen,
       COUNT(*) AS n_rows, COUNT(DISTINCT ingestion_time) AS n_batches,
       CAST(SUM(CASE WHEN current_price > 0 AND market_cap > 0 AND market_cap_rank > 0
                     AND total_volume > 0 AND high_24h > 0 AND low_24h > 0 THEN 1 ELSE 0 END) AS BIGINT) AS n_valid,
       r.coin_id IN (SELECT coin_id FROM asset_dim WHERE coin_id IS NOT NULL) AS in_dimension
FROM market_raw r WHERE r.coin_id IS NOT NULL GROUP BY r.coin_id
