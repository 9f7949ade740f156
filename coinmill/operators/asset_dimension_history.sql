-- Versions of each asset's symbol and name in landing order.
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
, named AS (SELECT * FROM clean WHERE coin_id IS NOT NULL AND symbol IS NOT NULL AND name_ IS NOT NULL),
flagged AS (
  SELECT id, coin_id, symbol, name_, ingestion_time,
         row_number() OVER w AS pos,
         CASE WHEN lag(id) OVER w IS NULL OR lag(symbol) OVER w <> symbol OR lag(name_) OVER w <> name_
              THEN 1 ELSE 0 END AS is_start,
         COUNT(*) OVER (PARTITION BY coin_id) AS total
  FROM named WINDOW w AS (PARTITION BY coin_id ORDER BY id)),
starts AS (SELECT * FROM flagged WHERE is_start = 1)
SELECT coin_id, CAST(row_number() OVER v AS INTEGER) AS version, symbol, name_,
       ingestion_time AS valid_from, lead(ingestion_time) OVER v AS valid_to, id AS first_id,
       CAST(COALESCE(lead(pos) OVER v, total + 1) - pos AS BIGINT) AS n_rows,
       lead(id) OVER v IS NULL AS is_current
FROM starts WINDOW v AS (PARTITION BY coin_id ORDER BY id)
