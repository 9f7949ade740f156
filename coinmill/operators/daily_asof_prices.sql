-- Each asset's price at every midnight of its quoted period, as of the latest snapshot.
WITH clean AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT id, coin_id, symbol, name_,
           CAST(current_price AS DOUBLE) AS current_price, CAST(market_cap AS DOUBLE) AS market_cap,
           market_cap_rank, CAST(total_volume AS DOUBLE) AS total_volume,
           CAST(high_24h AS DOUBLE) AS high_24h, CAST(low_24h AS DOUBLE) AS low_24h,
           CAST(price_change_24h AS DOUBLE) AS price_change_24h,
           CAST(price_change_percentage_24h AS DOUBLE) AS price_change_percentage_24h,
           ath, ath_date, last_updated, ingestion_time,
           row_number() OVER (PARTITION BY coin_id, ingestion_time ORDER BY id) AS rn
    FROM market_raw)
  WHERE rn = 1 AND current_price > 0 AND market_cap > 0 AND market_cap_rank > 0
    AND total_volume > 0 AND high_24h > 0 AND low_24h > 0),
snaps AS (SELECT * FROM clean WHERE coin_id IS NOT NULL AND last_updated IS NOT NULL)
, spans AS (SELECT coin_id, MIN(last_updated) AS lo, MAX(last_updated) AS hi FROM snaps GROUP BY coin_id),
marks AS (
  SELECT coin_id, m AS mark
  FROM spans, LATERAL (SELECT unnest(generate_series(
      CASE WHEN lo = date_trunc('day', lo) THEN date_trunc('day', lo) ELSE date_trunc('day', lo) + INTERVAL 1 DAY END,
      date_trunc('day', hi), INTERVAL 1 DAY)) AS m))
SELECT m.coin_id, m.mark,
       arg_max(s.current_price, (s.last_updated, s.id)) AS price,
       arg_max(s.id, (s.last_updated, s.id)) AS source_id,
       CAST(trunc(date_diff('microsecond', MAX(s.last_updated), m.mark) / 1000000) AS BIGINT) AS age_seconds
FROM marks m JOIN snaps s ON s.coin_id = m.coin_id AND s.last_updated <= m.mark
GROUP BY m.coin_id, m.mark
