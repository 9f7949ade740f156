-- Connected components of assets linked by strongly correlated daily returns.
WITH RECURSIVE clean AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT id, coin_id, CAST(current_price AS DOUBLE) AS current_price, CAST(market_cap AS DOUBLE) AS market_cap,
           market_cap_rank, CAST(total_volume AS DOUBLE) AS total_volume,
           CAST(high_24h AS DOUBLE) AS high_24h, CAST(low_24h AS DOUBLE) AS low_24h,
           last_updated, ingestion_time,
           row_number() OVER (PARTITION BY coin_id, ingestion_time ORDER BY id) AS rn
    FROM market_raw)
  WHERE rn = 1 AND current_price > 0 AND market_cap > 0 AND market_cap_rank > 0
    AND total_volume > 0 AND high_24h > 0 AND low_24h > 0),
snaps AS (SELECT * FROM clean WHERE coin_id IS NOT NULL AND last_updated IS NOT NULL),
closes AS (SELECT coin_id, CAST(last_updated AS DATE) AS day,
                  arg_max(current_price, (last_updated, id)) AS close
           FROM snaps GROUP BY 1, 2),
rets AS (SELECT coin_id, day, ret FROM (
           SELECT coin_id, day,
                  CASE WHEN day - lag(day) OVER w = 1 THEN close / lag(close) OVER w - 1 END AS ret
           FROM closes WINDOW w AS (PARTITION BY coin_id ORDER BY day))
         WHERE ret IS NOT NULL),
pairs AS (
  SELECT a.coin_id AS coin_a, b.coin_id AS coin_b, COUNT(*) AS n_days,
         CASE WHEN MAX(a.ret) > MIN(a.ret) AND MAX(b.ret) > MIN(b.ret) THEN corr(a.ret, b.ret) END AS c
  FROM rets a JOIN rets b ON a.day = b.day AND a.coin_id < b.coin_id
  GROUP BY a.coin_id, b.coin_id),
edges AS (
  SELECT coin_a AS src, coin_b AS dst FROM pairs WHERE n_days >= 30 AND c >= 0.8
  UNION ALL
  SELECT coin_b, coin_a FROM pairs WHERE n_days >= 30 AND c >= 0.8),
nodes AS (SELECT DISTINCT coin_id AS node FROM rets),
reach(node, other) AS (
  SELECT node, node FROM nodes
  UNION
  SELECT r.node, e.dst FROM reach r JOIN edges e ON r.other = e.src),
labels AS (SELECT node, MIN(other) AS component FROM reach GROUP BY node)
SELECT node AS coin_id, component, COUNT(*) OVER (PARTITION BY component) AS component_size
FROM labels
