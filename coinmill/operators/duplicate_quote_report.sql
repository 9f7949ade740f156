-- Repeated quotes inside bronze batches: whether copies agree and which are valid.
WITH flagged AS (
  SELECT *, (current_price > 0 AND market_cap > 0 AND market_cap_rank > 0 AND total_volume > 0
             AND high_24h > 0 AND low_24h > 0) IS TRUE AS valid
  FROM market_raw)
SELECT coin_id, ingestion_time, COUNT(*) AS n_rows, MIN(id) AS first_id, MAX(id) AS last_id,
       COUNT(DISTINCT (coin_id, symbol, name_, current_price, market_cap, market_cap_rank, total_volume,
                       high_24h, low_24h, price_change_24h, price_change_percentage_24h, ath, ath_date,
                       last_updated, ingestion_time)) = 1 AS identical,
       arg_min(valid, id) AS first_valid, bool_or(valid) AS any_valid
FROM flagged GROUP BY coin_id, ingestion_time HAVING COUNT(*) >= 2
