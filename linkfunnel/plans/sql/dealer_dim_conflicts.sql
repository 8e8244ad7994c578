SELECT dealer_code, count(*) AS dim_rows, count(DISTINCT region) AS regions, count(DISTINCT zone) AS zones
FROM dealer_dim GROUP BY dealer_code HAVING count(*) >= 2
