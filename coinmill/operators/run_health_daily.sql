-- Daily run outcomes from each run's current line.
WITH lines AS (SELECT DISTINCT * FROM fetch_runs),
state AS (
  SELECT *, row_number() OVER (PARTITION BY run_id
            ORDER BY started_at DESC, finished_at DESC NULLS FIRST, status DESC,
                     stage_reached DESC, error_message DESC) AS rn
  FROM lines)
SELECT CAST(started_at AS DATE) AS day,
       COUNT(*) AS runs,
       COUNT(*) FILTER (WHERE status = 'success') AS succeeded,
       COUNT(*) FILTER (WHERE status = 'failed') AS failed,
       COUNT(*) FILTER (WHERE status = 'stopped') AS stopped,
       CAST(COALESCE(SUM(rows_fetched), 0) AS BIGINT) AS rows_fetched,
       CAST(COUNT(*) FILTER (WHERE status IN ('failed', 'stopped')) AS DOUBLE) / COUNT(*) AS failure_rate
FROM state WHERE rn = 1
GROUP BY 1
