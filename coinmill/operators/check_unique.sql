-- Key values held by more than one row.
SELECT 'asset_dim' AS table_name, 'id' AS column_name, CAST(id AS VARCHAR) AS key_value,
       COUNT(*) AS n_rows
FROM asset_dim WHERE id IS NOT NULL GROUP BY id HAVING COUNT(*) > 1
UNION ALL
SELECT 'asset_dim', 'coin_id', coin_id, COUNT(*)
FROM asset_dim WHERE coin_id IS NOT NULL GROUP BY coin_id HAVING COUNT(*) > 1
UNION ALL
SELECT 'fact_market', 'id', CAST(id AS VARCHAR), COUNT(*)
FROM fact_market WHERE id IS NOT NULL GROUP BY id HAVING COUNT(*) > 1
UNION ALL
SELECT 'overview_prior', 'coin_id', coin_id, COUNT(*)
FROM overview_prior WHERE coin_id IS NOT NULL GROUP BY coin_id HAVING COUNT(*) > 1
UNION ALL
SELECT 'statistics_prior', 'coin_id', coin_id, COUNT(*)
FROM statistics_prior WHERE coin_id IS NOT NULL GROUP BY coin_id HAVING COUNT(*) > 1
