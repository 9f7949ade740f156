-- The earliest fact per bronze row.
SELECT * EXCLUDE (rn) FROM (
  SELECT *, row_number() OVER (PARTITION BY bronze_id ORDER BY id) AS rn FROM fact_market)
WHERE rn = 1
