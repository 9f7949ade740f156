-- The first fate that applies to each bronze row, its facts, and facts of no bronze row.
WITH loads AS (SELECT bronze_id, COUNT(*) AS n FROM fact_market GROUP BY bronze_id),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY coin_id, ingestion_time ORDER BY id) AS rn
  FROM market_raw),
fates AS (
  SELECT CAST(ingestion_time AS DATE) AS day, COALESCE(n, 0) AS n,
         CASE WHEN rn > 1 THEN 'repeated'
              WHEN NOT COALESCE(current_price > 0 AND market_cap > 0 AND market_cap_rank > 0
                                AND total_volume > 0 AND high_24h > 0 AND low_24h > 0, false)
                THEN 'invalid'
              WHEN coin_id IS NULL OR symbol IS NULL OR name_ IS NULL THEN 'unnamed'
              WHEN n IS NOT NULL THEN 'loaded'
              ELSE 'missing' END AS fate
  FROM ranked LEFT JOIN loads ON ranked.id = loads.bronze_id)
SELECT day, COUNT(*) AS raw_rows,
       COUNT(*) FILTER (fate = 'repeated') AS repeated,
       COUNT(*) FILTER (fate = 'invalid') AS invalid,
       COUNT(*) FILTER (fate = 'unnamed') AS unnamed,
       COUNT(*) FILTER (fate = 'loaded') AS loaded,
       COUNT(*) FILTER (fate = 'missing') AS missing,
       CAST(COALESCE(SUM(n) FILTER (fate IN ('repeated', 'invalid', 'unnamed')), 0) AS BIGINT)
         AS wrong_facts,
       CAST(COALESCE(SUM(n - 1) FILTER (fate = 'loaded'), 0) AS BIGINT) AS extra_facts
FROM fates GROUP BY day
UNION ALL
SELECT NULL, 0, 0, 0, 0, 0, 0, COUNT(*), 0
FROM fact_market WHERE bronze_id NOT IN (SELECT id FROM market_raw) HAVING COUNT(*) > 0
