WITH g AS (
  SELECT change_id, user_id, region_name, CAST(changed_at AS DATE) AS first_day,
    (SELECT min(CAST(n.changed_at AS DATE)) FROM user_territory n WHERE n.user_id = t.user_id AND n.change_id > t.change_id) AS next_day
  FROM user_territory t
),
r AS (
  SELECT DISTINCT change_id, user_id, regexp_replace(unnest(string_split(region_name, ',')), '^\s+|\s+$', '', 'g') AS region, first_day, next_day FROM g
),
f AS (
  SELECT id, dealer_code,
    CASE WHEN regexp_full_match(regexp_replace(cdate, '^\s+|\s+$', '', 'g'), '\d{4}-\d\d-\d\d') THEN try_cast(regexp_replace(cdate, '^\s+|\s+$', '', 'g') AS DATE) END AS sent_on,
    CASE WHEN regexp_full_match(regexp_replace(f_click_date, '^\s+|\s+$', '', 'g'), '\d{4}-\d\d-\d\d') THEN try_cast(regexp_replace(f_click_date, '^\s+|\s+$', '', 'g') AS DATE) END AS clicked_on,
    CASE WHEN regexp_full_match(regexp_replace(feedback_date, '^\s+|\s+$', '', 'g'), '\d{4}-\d\d-\d\d') THEN try_cast(regexp_replace(feedback_date, '^\s+|\s+$', '', 'g') AS DATE) END AS answered_on
  FROM campaign_fact
),
s AS (SELECT DISTINCT d.region, f.* FROM f JOIN dealer_dim d ON d.dealer_code = f.dealer_code)
SELECT r.change_id, r.user_id, r.region, r.first_day, r.next_day, count(s.id) AS sent, count(s.clicked_on) AS clicked, count(s.answered_on) AS answered
FROM r LEFT JOIN s ON s.region = r.region AND s.sent_on >= r.first_day AND (r.next_day IS NULL OR s.sent_on < r.next_day)
WHERE r.region IN (SELECT region FROM dealer_dim)
GROUP BY ALL
