-- Every null in a required column of the dimension, fact and reporting tables.
SELECT 'asset_dim' AS table_name, c AS column_name, CAST(id AS VARCHAR) AS row_key
FROM (SELECT id, unnest(['id', 'coin_id', 'symbol', 'name_']) AS c,
             unnest([id IS NULL, coin_id IS NULL, symbol IS NULL, name_ IS NULL]) AS is_null
      FROM asset_dim) WHERE is_null
UNION ALL
SELECT 'fact_market', c, CAST(id AS VARCHAR)
FROM (SELECT id, unnest(['id', 'dim_id', 'prices', 'total_volume']) AS c,
             unnest([id IS NULL, dim_id IS NULL, prices IS NULL, total_volume IS NULL]) AS is_null
      FROM fact_market) WHERE is_null
UNION ALL
SELECT 'overview_prior', c, coin_id
FROM (SELECT coin_id, unnest(['coin_id', 'symbol', 'name_']) AS c,
             unnest([coin_id IS NULL, symbol IS NULL, name_ IS NULL]) AS is_null
      FROM overview_prior) WHERE is_null
UNION ALL
SELECT 'statistics_prior', c, coin_id
FROM (SELECT coin_id, unnest(['coin_id', 'symbol', 'name_']) AS c,
             unnest([coin_id IS NULL, symbol IS NULL, name_ IS NULL]) AS is_null
      FROM statistics_prior) WHERE is_null
