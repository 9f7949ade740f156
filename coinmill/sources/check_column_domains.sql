-- Payload values the typed bronze columns cannot hold.
WITH pages AS (SELECT DISTINCT ON (page_id) * FROM quote_pages ORDER BY page_id),
docs AS (
  SELECT page_id, run_id, fetched_at, http_status, body,
         CASE WHEN body IS NOT NULL AND json_valid(body) AND json_type(body) = 'ARRAY'
              THEN json_extract(body, '$[*]') END AS items
  FROM pages),
elems AS (
  SELECT page_id, run_id, fetched_at, CAST(i - 1 AS INTEGER) AS position, e
  FROM (SELECT page_id, run_id, fetched_at, unnest(items) AS e, generate_subscripts(items, 1) AS i
        FROM docs WHERE items IS NOT NULL)),
required AS (
  SELECT unnest(['id', 'symbol', 'name', 'current_price', 'market_cap', 'market_cap_rank',
                 'total_volume', 'high_24h', 'low_24h', 'price_change_24h',
                 'price_change_percentage_24h', 'ath', 'ath_date', 'last_updated']) AS k),
missing AS (
  SELECT el.page_id, el.position, r.k AS missing_key
  FROM elems el, required r
  WHERE json_type(el.e) <> 'OBJECT' OR json_type(el.e, '$."' || r.k || '"') IS NULL),
vals AS (
  SELECT el.page_id, el.position, r.k AS field, json_type(el.e, '$."' || r.k || '"') AS t,
         json_extract(el.e, '$."' || r.k || '"') AS v,
         json_extract_string(el.e, '$."' || r.k || '"') AS s
  FROM elems el, required r
  WHERE json_type(el.e) = 'OBJECT' AND json_type(el.e, '$."' || r.k || '"') NOT IN ('NULL')),
numeric AS (
  SELECT *, (t IN ('BIGINT', 'UBIGINT', 'DOUBLE', 'HUGEINT')
             OR (t = 'VARCHAR' AND regexp_full_match(s, '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)([eE][+-]?[0-9]+)?'))) AS is_num
  FROM vals),
bad AS (
  SELECT page_id, position, field,
         CASE
           WHEN field IN ('id', 'symbol', 'name') THEN
             CASE WHEN t <> 'VARCHAR' THEN 'not_text' WHEN length(s) > 50 THEN 'too_long' END
           WHEN field = 'market_cap_rank' THEN
             CASE WHEN NOT is_num THEN 'not_number'
                  WHEN try_cast(s AS DECIMAL(38,18)) IS NULL
                    OR try_cast(s AS DECIMAL(38,18)) <> floor(try_cast(s AS DECIMAL(38,18)))
                    OR try_cast(s AS DECIMAL(38,18)) NOT BETWEEN -32768 AND 32767 THEN 'out_of_range' END
           WHEN field IN ('ath_date', 'last_updated') THEN
             CASE WHEN t <> 'VARCHAR'
                    OR NOT regexp_full_match(s, '[0-9]{4}-[0-9]{2}-[0-9]{2}[T ][0-9]{2}:[0-9]{2}(:[0-9]{2}([.][0-9]{1,9})?)?(Z|[+-][0-9]{2}(:?[0-9]{2})?)?')
                    OR try_cast(regexp_replace(s, '(Z|[+-][0-9]{2}(:?[0-9]{2})?)$', '') AS TIMESTAMP) IS NULL
                  THEN 'bad_time' END
           ELSE CASE WHEN NOT is_num THEN 'not_number' END
         END AS reason,
         CAST(v AS VARCHAR) AS value
  FROM numeric),
violations AS (SELECT * FROM bad WHERE reason IS NOT NULL),
verdict AS (
  SELECT d.page_id, d.run_id, d.fetched_at,
         CASE WHEN d.items IS NOT NULL THEN CAST(len(d.items) AS INTEGER) END AS n_elements,
         CASE WHEN d.http_status IS NULL OR d.http_status <> 200 OR d.body IS NULL THEN 'fetch_failed'
              WHEN d.items IS NULL THEN 'not_array'
              WHEN d.page_id IN (SELECT page_id FROM missing) THEN 'missing_key'
              WHEN d.page_id IN (SELECT page_id FROM violations) THEN 'bad_value' END AS reason
  FROM docs d)
SELECT page_id, position, field, reason, value FROM violations
