-- Places ranked by use per catalog.
SELECT place_id, catalog_id, coalesce(amount, 0) AS amount,
       CAST(row_number() OVER (PARTITION BY catalog_id ORDER BY coalesce(amount, 0), place_id) - 1 AS INTEGER) AS rank
FROM place_catalog
