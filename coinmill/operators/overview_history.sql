-- Every row that the overview showed of each asset, refreshed after each batch.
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
named AS (SELECT * FROM clean WHERE coin_id IS NOT NULL AND symbol IS NOT NULL AND name_ IS NOT NULL),
refreshed AS (
  SELECT b.coin_id, b.ingestion_time,
         (SELECT s.id FROM named s
          WHERE s.coin_id = b.coin_id AND s.ingestion_time <= b.ingestion_time
          ORDER BY s.last_updated DESC NULLS FIRST, s.id DESC LIMIT 1) AS source_id
  FROM named b),
spans AS (SELECT coin_id, source_id, MIN(ingestion_time) AS valid_from FROM refreshed GROUP BY ALL)
SELECT s.coin_id, CAST(row_number() OVER w AS INTEGER) AS version, s.source_id,
       n.current_price AS current_prices, n.market_cap, n.market_cap_rank, n.total_volume,
       n.price_change_percentage_24h, n.last_updated, s.valid_from,
       lead(s.valid_from) OVER w AS valid_to
FROM spans s JOIN named n ON n.id = s.source_id
WINDOW w AS (PARTITION BY s.coin_id ORDER BY s.valid_from)
