-- Each fact's position in its asset's newest-first order.
SELECT f.id, d.coin_id, f.last_updated,
       CAST(row_number() OVER (PARTITION BY d.coin_id
                               ORDER BY f.last_updated DESC NULLS FIRST, f.id DESC) AS INTEGER)
         AS recency_rank
FROM fact_market f JOIN asset_dim d ON f.dim_id = d.id
