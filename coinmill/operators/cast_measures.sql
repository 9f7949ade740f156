-- Bronze with the seven price and volume measures as doubles.
SELECT id, coin_id, symbol, name_,
       CAST(current_price AS DOUBLE) AS current_price,
       CAST(market_cap AS DOUBLE) AS market_cap,
       market_cap_rank,
       CAST(total_volume AS DOUBLE) AS total_volume,
       CAST(high_24h AS DOUBLE) AS high_24h,
       CAST(low_24h AS DOUBLE) AS low_24h,
       CAST(price_change_24h AS DOUBLE) AS price_change_24h,
       CAST(price_change_percentage_24h AS DOUBLE) AS price_change_percentage_24h,
       ath, ath_date, last_updated, ingestion_time
FROM market_raw
