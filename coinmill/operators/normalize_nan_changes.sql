-- The two 24-hour change columns with NaN turned into null.
SELECT id,
       CASE WHEN isnan(price_change_24h) THEN NULL ELSE price_change_24h END AS price_change_24h,
       CASE WHEN isnan(price_change_percentage_24h) THEN NULL ELSE price_change_percentage_24h END
         AS price_change_percentage_24h,
       COALESCE(isnan(price_change_24h), false) OR COALESCE(isnan(price_change_percentage_24h), false)
         AS was_nan
FROM fact_market
