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
u AS (SELECT * FROM user_territory ORDER BY change_id DESC LIMIT 1),
names AS (SELECT DISTINCT regexp_replace(x, '^\s+|\s+$', '', 'g') AS name FROM (SELECT unnest(string_split(coalesce(region_name, ''), ',')) AS x FROM u) WHERE regexp_replace(x, '^\s+|\s+$', '', 'g') <> ''),
rows AS (
  SELECT f.id, f.dealer_code AS fact_dealer_code, d.dealer_code, d.region AS dealer_region, d.zone AS dealer_zone,
    CASE WHEN f.id IS NULL THEN 0 ELSE
      (f.v_c_date IS NOT NULL)::INT + (f.v_click_date IS NOT NULL)::INT + (f.f_click_date IS NOT NULL)::INT
      + (f.click_date IS NOT NULL AND f.feedback_date IS NOT NULL)::INT END AS points
  FROM dealer_dim d LEFT JOIN f ON f.dealer_code = d.dealer_code
  WHERE d.region IN (SELECT name FROM names)
)
SELECT id, fact_dealer_code, dealer_code, dealer_region, dealer_zone,
  sum(points) OVER (PARTITION BY dealer_region)::BIGINT AS sub_total
FROM rows
