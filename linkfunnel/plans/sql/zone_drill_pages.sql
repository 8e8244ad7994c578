WITH f AS (
  SELECT id, dealer_code, v.*
  FROM (SELECT *, regexp_replace(columns(['cdate', 'v_c_date', 'v_click_date', 'f_click_date', 'click_date', 'feedback_date']), '^\s+|\s+$', '', 'g') AS 't_\0' FROM campaign_fact) c,
    LATERAL (SELECT CASE WHEN regexp_full_match(t_cdate, '\d{4}-\d\d-\d\d') THEN try_cast(t_cdate AS DATE) END AS sent_on,
      coalesce(regexp_full_match(t_v_c_date, '\d{4}-\d\d-\d\d') AND try_cast(t_v_c_date AS DATE) IS NOT NULL, false) AS video_sent,
      coalesce(regexp_full_match(t_v_click_date, '\d{4}-\d\d-\d\d') AND try_cast(t_v_click_date AS DATE) IS NOT NULL, false) AS video_clicked,
      coalesce(regexp_full_match(t_f_click_date, '\d{4}-\d\d-\d\d') AND try_cast(t_f_click_date AS DATE) IS NOT NULL, false) AS form_clicked,
      coalesce(regexp_full_match(t_click_date, '\d{4}-\d\d-\d\d') AND try_cast(t_click_date AS DATE) IS NOT NULL
        AND regexp_full_match(t_feedback_date, '\d{4}-\d\d-\d\d') AND try_cast(t_feedback_date AS DATE) IS NOT NULL, false) AS answered) v
  WHERE v.sent_on BETWEEN DATE '2024-06-01' AND DATE '2024-12-18'
),
p AS (
  SELECT d.zone, row_number() OVER (PARTITION BY d.zone ORDER BY f.id NULLS FIRST, d.region NULLS FIRST, d.city NULLS FIRST) AS row_no,
    f.id, f.dealer_code, d.region AS dealer_region, d.city AS dealer_city
  FROM f JOIN dealer_dim d ON d.dealer_code = f.dealer_code WHERE d.zone IS NOT NULL AND f.form_clicked
),
t AS (SELECT zone, count(*) AS total_rows, (count(*) + 9) // 10 AS total_pages, count(DISTINCT dealer_code) AS distinct_dealers FROM p GROUP BY zone),
m AS (
  SELECT zone, count(*) FILTER (video_sent) AS video_send_count, count(*) FILTER (video_clicked) AS video_click_count,
    count(*) FILTER (form_clicked) AS total_feedback_click_count, count(*) FILTER (answered) AS feedback_sms_video_count
  FROM f JOIN (SELECT DISTINCT zone, dealer_code FROM dealer_dim) USING (dealer_code) GROUP BY zone
)
SELECT p.zone, p.row_no, (p.row_no + 9) // 10 AS page, p.id, p.dealer_code, p.dealer_region, p.dealer_city, t.total_rows, t.total_pages, t.distinct_dealers,
  m.video_send_count, m.video_click_count, m.total_feedback_click_count, m.feedback_sms_video_count
FROM p JOIN t USING (zone) JOIN m USING (zone)
