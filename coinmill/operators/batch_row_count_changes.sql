-- Raw and cleaned rows per bronze batch against the previous batch.
WITH clean AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY coin_id, ingestion_time ORDER BY id) AS rn FROM market_raw)
  WHERE rn = 1 AND current_price > 0 AND market_cap > 0 AND market_cap_rank > 0
    AND total_volume > 0 AND high_24h > 0 AND low_24h > 0),
per_batch AS (
  SELECT r.ingestion_time, r.raw_rows, CAST(COALESCE(c.clean_rows, 0) AS BIGINT) AS clean_rows
  FROM (SELECT ingestion_time, COUNT(*) AS raw_rows FROM market_raw GROUP BY ingestion_time) r
  LEFT JOIN (SELECT ingestion_time, COUNT(*) AS clean_rows FROM clean GROUP BY ingestion_time) c
    USING (ingestion_time))
SELECT ingestion_time, raw_rows, clean_rows, lag(clean_rows) OVER (ORDER BY ingestion_time) AS prev_clean_rows,
       CASE WHEN lag(clean_rows) OVER (ORDER BY ingestion_time) > 0
            THEN CAST(clean_rows AS DOUBLE) / lag(clean_rows) OVER (ORDER BY ingestion_time) END AS ratio
FROM per_batch
