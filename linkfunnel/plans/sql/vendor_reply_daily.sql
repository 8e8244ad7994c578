SELECT CAST(ts AS DATE) AS day, count(*) AS replies, count(DISTINCT feedback_code) AS links,
  count(*) FILTER (WHERE (body IS NULL OR coalesce(CASE WHEN json_valid(body) THEN (CASE WHEN json_type(body) = 'OBJECT' THEN list_contains(json_keys(body), 'error') END) END, false))) AS failed, count(*) FILTER (WHERE NOT (body IS NULL OR coalesce(CASE WHEN json_valid(body) THEN (CASE WHEN json_type(body) = 'OBJECT' THEN list_contains(json_keys(body), 'error') END) END, false))) AS ok
FROM send_response GROUP BY 1
