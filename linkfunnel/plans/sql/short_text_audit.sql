WITH a AS (
  SELECT 1 AS question, answer1 AS answer FROM feedback_log
  UNION ALL
  SELECT 2 AS question, answer2 AS answer FROM feedback_log
  UNION ALL
  SELECT 3 AS question, answer3 AS answer FROM feedback_log
  UNION ALL
  SELECT 4 AS question, answer4 AS answer FROM feedback_log
  UNION ALL
  SELECT 5 AS question, answer5 AS answer FROM feedback_log
),
g AS (SELECT question, strlen(answer) AS bytes FROM a WHERE regexp_replace(answer, '^\s+|\s+$', '', 'g') <> '')
SELECT CAST(q.question AS INTEGER) AS question, count(bytes) AS answers_given, count(*) FILTER (WHERE bytes < 60) AS short_answers,
  count(*) FILTER (WHERE bytes >= 60) AS long_answers, coalesce(max(bytes), 0) AS longest_bytes
FROM range(1, 6) q(question) LEFT JOIN g ON g.question = q.question GROUP BY 1
