-- Logged page and row counts per run against the recorded pages.
WITH pages AS (SELECT DISTINCT ON (page_id) page_id, run_id, body FROM quote_pages),
rec AS (
  SELECT run_id, COUNT(*) AS recorded_pages,
         CAST(SUM(CASE WHEN json_valid(body) AND json_type(body) = 'ARRAY'
                       THEN json_array_length(body) ELSE 0 END) AS BIGINT) AS recorded_rows
  FROM pages GROUP BY run_id),
logged AS (
  SELECT run_id, MAX(pages_fetched) AS logged_pages, MAX(rows_fetched) AS logged_rows
  FROM fetch_runs GROUP BY run_id)
SELECT COALESCE(l.run_id, r.run_id) AS run_id, l.logged_pages, l.logged_rows,
       CAST(COALESCE(r.recorded_pages, 0) AS BIGINT) AS recorded_pages,
       CAST(COALESCE(r.recorded_rows, 0) AS BIGINT) AS recorded_rows,
       COALESCE(l.logged_pages = COALESCE(r.recorded_pages, 0)
                AND l.logged_rows = COALESCE(r.recorded_rows, 0), false) AS matches
FROM logged l FULL OUTER JOIN rec r ON l.run_id = r.run_id
