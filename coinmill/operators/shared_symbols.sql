-- Folded ticker symbols held by more than one asset.
WITH folded AS (
  SELECT DISTINCT lower(regexp_replace(symbol, '^\s+|\s+$', '', 'g')) AS symbol, coin_id
  FROM asset_dim WHERE symbol IS NOT NULL AND coin_id IS NOT NULL)
SELECT symbol, COUNT(*) AS n_assets, list_sort(list(coin_id)) AS coin_ids
FROM folded GROUP BY symbol HAVING COUNT(*) >= 2
