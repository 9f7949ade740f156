-- Bronze rows whose six checked measures are present and above zero.
SELECT * FROM market_raw
WHERE current_price > 0 AND market_cap > 0 AND market_cap_rank > 0
  AND total_volume > 0 AND high_24h > 0 AND low_24h > 0
