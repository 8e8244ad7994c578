SELECT dealer_code, count(*) AS fact_rows
FROM campaign_fact
WHERE dealer_code IS NULL OR dealer_code NOT IN (SELECT dealer_code FROM dealer_dim)
GROUP BY dealer_code
