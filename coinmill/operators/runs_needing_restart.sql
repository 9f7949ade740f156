-- Runs whose current line (latest start, then latest finish, null finish latest) is not a success.
WITH lines AS (SELECT DISTINCT * FROM fetch_runs),
state AS (
  SELECT *, row_number() OVER (PARTITION BY run_id
            ORDER BY started_at DESC, finished_at DESC NULLS FIRST, status DESC,
                     stage_reached DESC, error_message DESC) AS rn
  FROM lines),
picked AS (SELECT * FROM state WHERE rn = 1 AND status IS DISTINCT FROM 'success'),
lines_of AS (
  SELECT run_id, list_filter(string_split_regex(error_message, '\r?\n'),
                             lambda x: regexp_replace(x, '\s+', '', 'g') <> '') AS ls
  FROM picked)
SELECT p.run_id, p.started_at, p.status, p.stage_reached,
       CASE WHEN len(l.ls) > 0 THEN regexp_replace(l.ls[-1], '^\s+|\s+$', '', 'g') END AS error_line
FROM picked p JOIN lines_of l USING (run_id)
