WITH f AS (
  SELECT * REPLACE (
    CASE WHEN regexp_full_match(regexp_replace(cdate, '^\s+|\s+$', '', 'g'), '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN CAST(try_strptime(regexp_replace(cdate, '^\s+|\s+$', '', 'g'), '%Y-%m-%d') AS DATE) END AS cdate,
    CASE WHEN regexp_full_match(regexp_replace(v_c_date, '^\s+|\s+$', '', 'g'), '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN CAST(try_strptime(regexp_replace(v_c_date, '^\s+|\s+$', '', 'g'), '%Y-%m-%d') AS DATE) END AS v_c_date,
    CASE WHEN regexp_full_match(regexp_replace(v_click_date, '^\s+|\s+$', '', 'g'), '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN CAST(try_strptime(regexp_replace(v_click_date, '^\s+|\s+$', '', 'g'), '%Y-%m-%d') AS DATE) END AS v_click_date,
    CASE WHEN regexp_full_match(regexp_replace(f_click_date, '^\s+|\s+$', '', 'g'), '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN CAST(try_strptime(regexp_replace(f_click_date, '^\s+|\s+$', '', 'g'), '%Y-%m-%d') AS DATE) END AS f_click_date,
    CASE WHEN regexp_full_match(regexp_replace(click_date, '^\s+|\s+$', '', 'g'), '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN CAST(try_strptime(regexp_replace(click_date, '^\s+|\s+$', '', 'g'), '%Y-%m-%d') AS DATE) END AS click_date,
    CASE WHEN regexp_full_match(regexp_replace(feedback_date, '^\s+|\s+$', '', 'g'), '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN CAST(try_strptime(regexp_replace(feedback_date, '^\s+|\s+$', '', 'g'), '%Y-%m-%d') AS DATE) END AS feedback_date
  )
  FROM campaign_fact
)
SELECT f.id, f.dealer_code AS fact_dealer_code, f.cust_name, f.mobile, f.model_name, f.cdate, f.v_c_date, f.v_click_date, f.f_click_date, f.click_date, f.feedback_date, d.dealer_code, d.dealer_name, d.region AS dealer_region, d.zone AS dealer_zone, d.city AS dealer_city
FROM dealer_dim d JOIN f ON f.dealer_code = d.dealer_code
WHERE f.f_click_date IS NOT NULL AND d.region = 'North'
ORDER BY coalesce(list_position(['Central', 'East', 'North', 'PMB', 'South', 'West'], d.region), 0), d.region NULLS FIRST, f.id, d.zone NULLS FIRST, d.city NULLS FIRST
LIMIT 10 OFFSET 0
