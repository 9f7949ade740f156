-- Bronze rows loaded into the fact more than once, and whether the copies agree.
SELECT bronze_id, COUNT(*) AS n_facts, MIN(id) AS first_fact_id, MAX(id) AS last_fact_id,
       MIN(load_id) AS first_load_id, MAX(load_id) AS last_load_id,
       COUNT(DISTINCT (dim_id, prices, market_cap, market_cap_rank, total_volume, high_24h, low_24h,
                       price_change_24h, price_change_percentage_24h, ath, ath_date, last_updated,
                       bronze_id)) = 1 AS same_values
FROM fact_market WHERE bronze_id IS NOT NULL
GROUP BY bronze_id HAVING COUNT(*) >= 2
