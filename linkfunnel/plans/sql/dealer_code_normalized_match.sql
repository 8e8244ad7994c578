WITH c AS (SELECT dealer_code, count(*) AS fact_rows FROM campaign_fact
           WHERE dealer_code NOT IN (SELECT dealer_code FROM dealer_dim) GROUP BY dealer_code)
SELECT c.dealer_code, upper(regexp_replace(c.dealer_code, '^\s+|\s+$', '', 'g')) AS normalized, c.fact_rows
FROM c WHERE upper(regexp_replace(c.dealer_code, '^\s+|\s+$', '', 'g')) IN (SELECT upper(regexp_replace(dealer_code, '^\s+|\s+$', '', 'g')) FROM dealer_dim)
