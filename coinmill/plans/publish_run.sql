-- Violation counts of the stored dimension and facts as a staged run, and the verdict.
WITH nn AS (
  SELECT (SELECT COUNT(*) FROM asset_dim WHERE id IS NULL OR coin_id IS NULL OR symbol IS NULL OR name_ IS NULL)
       + (SELECT COUNT(*) FROM fact_market WHERE id IS NULL OR dim_id IS NULL OR prices IS NULL OR total_volume IS NULL)
         AS v),
uq AS (
  SELECT (SELECT COUNT(*) FROM (
            SELECT id, coin_id, COUNT(*) OVER (PARTITION BY id) AS n_id,
                   COUNT(*) OVER (PARTITION BY coin_id) AS n_coin FROM asset_dim)
          WHERE (id IS NOT NULL AND n_id > 1) OR (coin_id IS NOT NULL AND n_coin > 1))
       + (SELECT COALESCE(SUM(n), 0) FROM (SELECT COUNT(*) AS n FROM fact_market WHERE id IS NOT NULL
                                            GROUP BY id HAVING COUNT(*) > 1)) AS v),
fk AS (SELECT COUNT(*) AS v FROM fact_market f WHERE NOT EXISTS (SELECT 1 FROM asset_dim d WHERE d.id = f.dim_id)),
counts AS (
  SELECT 'not_null' AS check_name, CAST(v AS BIGINT) AS violations FROM nn
  UNION ALL SELECT 'unique', CAST(v AS BIGINT) FROM uq
  UNION ALL SELECT 'foreign_key', CAST(v AS BIGINT) FROM fk)
SELECT check_name, violations, (SELECT SUM(violations) = 0 FROM counts) AS published FROM counts
