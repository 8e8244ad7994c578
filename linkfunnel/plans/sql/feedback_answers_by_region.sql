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
p AS (SELECT DISTINCT region, dealer_code FROM dealer_dim WHERE region IS NOT NULL),
r AS (SELECT p.region, f.* FROM f JOIN p ON f.dealer_code = p.dealer_code WHERE f.feedback_date IS NOT NULL),
a AS (
  SELECT region, 1 AS question, feedback_answer1 AS answer FROM r
  UNION ALL SELECT region, 2, feedback_answer2 FROM r
  UNION ALL SELECT region, 3, feedback_answer3 FROM r
  UNION ALL SELECT region, 4, feedback_answer4 FROM r
  UNION ALL SELECT region, 5, feedback_answer5 FROM r
)
SELECT region, CAST(question AS INTEGER) AS question, answer, count(*) AS rows FROM a GROUP BY region, question, answer
