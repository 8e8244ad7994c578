WITH newest AS (SELECT * FROM send_response QUALIFY row_number() OVER (PARTITION BY feedback_code ORDER BY ts DESC, body DESC NULLS LAST) = 1),
p AS (SELECT feedback_code, ts, CASE WHEN (body IS NULL OR coalesce(CASE WHEN json_valid(body) THEN (CASE WHEN json_type(body) = 'OBJECT' THEN list_contains(json_keys(body), 'error') END) END, false)) THEN '' ELSE body END AS response, CASE WHEN (body IS NULL OR coalesce(CASE WHEN json_valid(body) THEN (CASE WHEN json_type(body) = 'OBJECT' THEN list_contains(json_keys(body), 'error') END) END, false)) THEN '' WHEN coalesce(CASE WHEN json_valid(body) THEN (CASE WHEN json_type(body, '$.data.mid') = 'VARCHAR' THEN json_extract_string(body, '$.data.mid') END) END, '') <> '' THEN CASE WHEN json_valid(body) THEN (CASE WHEN json_type(body, '$.data.mid') = 'VARCHAR' THEN json_extract_string(body, '$.data.mid') END) END ELSE 'ms101' END AS msg_id, CASE WHEN json_valid(body) THEN json_extract_string(body, '$.error.status') END AS error_status, CASE WHEN json_valid(body) THEN json_extract_string(body, '$.error.message') END AS error_message FROM newest)
SELECT o.id, o.feedback_code, o.video_code, p.response, p.msg_id, p.error_status, p.error_message, strftime(p.ts, '%Y-%m-%d') AS cdate
FROM campaign_outbox o JOIN p ON o.feedback_code = p.feedback_code
