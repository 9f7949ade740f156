-- Cross-asset least-squares fit of ln(volume) on ln(market cap) over the current overview.
WITH ov AS (
  SELECT market_cap, total_volume FROM (
    SELECT f.*, row_number() OVER (PARTITION BY d.coin_id ORDER BY f.last_updated DESC NULLS FIRST, f.id DESC) AS rn
    FROM fact_market f JOIN asset_dim d ON f.dim_id = d.id)
  WHERE rn = 1),
pts AS (SELECT ln(market_cap) AS x, ln(total_volume) AS y FROM ov
        WHERE market_cap > 0 AND NOT isnan(market_cap) AND total_volume > 0 AND NOT isnan(total_volume))
SELECT COUNT(*) AS n,
       CASE WHEN MAX(x) > MIN(x) THEN regr_intercept(y, x) END AS intercept,
       CASE WHEN MAX(x) > MIN(x) THEN regr_slope(y, x) END AS slope,
       CASE WHEN MAX(x) > MIN(x) AND MAX(y) > MIN(y) THEN regr_r2(y, x) END AS r_squared
FROM pts
