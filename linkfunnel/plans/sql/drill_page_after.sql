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
),
r AS (
  SELECT DISTINCT f.id, f.dealer_code AS fact_dealer_code, cust_name, mobile, model_name, cdate, v_c_date, v_click_date, f_click_date, click_date, feedback_date,
    d.dealer_code, d.dealer_name, d.region AS dealer_region, d.zone AS dealer_zone, d.city AS dealer_city
  FROM f JOIN dealer_dim d ON d.dealer_code = f.dealer_code
  WHERE f_click_date IS NOT NULL AND cdate BETWEEN DATE '2024-06-01' AND DATE '2024-12-18'
)
SELECT * FROM r
WHERE coalesce(list_position(['Central', 'East', 'North', 'PMB', 'South', 'West'], dealer_region), 0) > 3 OR (dealer_region = 'North' AND (id > 10000000150
  OR (id = 10000000150 AND (dealer_zone IS NOT NULL OR dealer_city IS NOT NULL OR dealer_name IS NOT NULL))))
ORDER BY coalesce(list_position(['Central', 'East', 'North', 'PMB', 'South', 'West'], dealer_region), 0), dealer_region NULLS FIRST, id NULLS FIRST, dealer_zone NULLS FIRST, dealer_city NULLS FIRST, dealer_name NULLS FIRST
LIMIT 10
