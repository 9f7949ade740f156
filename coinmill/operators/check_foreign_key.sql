-- Facts whose dim_id points at no dimension row (null included).
SELECT f.id, f.dim_id, f.bronze_id
FROM fact_market f
WHERE NOT EXISTS (SELECT 1 FROM asset_dim d WHERE d.id = f.dim_id)
