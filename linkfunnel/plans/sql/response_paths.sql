WITH clicks AS (SELECT regexp_extract(url, '^[^/]*/[^/]*/[^/]*/([^?#/]*)', 1) AS code, ts FROM click_log),
posts AS (SELECT regexp_replace(code, '^\s+|\s+$', '', 'g') AS code, ts FROM feedback_log),
c AS (SELECT code, min(ts) AS ts FROM clicks WHERE code <> '' GROUP BY code),
p AS (SELECT code, min(ts) AS ts FROM posts GROUP BY code),
s AS (
  SELECT
    CASE WHEN f.video_code NOT IN (SELECT feedback_code FROM campaign_fact WHERE feedback_code IS NOT NULL)
      THEN (SELECT ts FROM c WHERE c.code = f.video_code) END AS video,
    (SELECT ts FROM c WHERE c.code = f.feedback_code) AS form,
    least((SELECT ts FROM p WHERE p.code = f.feedback_code), (SELECT ts FROM p WHERE p.code = f.video_code)) AS answer
  FROM campaign_fact f
),
w AS (
  SELECT CASE
    WHEN video IS NULL AND form IS NULL AND answer IS NULL THEN 'none'
    WHEN video IS NULL AND form IS NULL THEN 'answer'
    WHEN video IS NULL AND answer IS NULL THEN 'form'
    WHEN form IS NULL AND answer IS NULL THEN 'video'
    WHEN answer IS NULL THEN CASE WHEN video <= form THEN 'video>form' ELSE 'form>video' END
    WHEN form IS NULL THEN CASE WHEN video <= answer THEN 'video>answer' ELSE 'answer>video' END
    WHEN video IS NULL THEN CASE WHEN form <= answer THEN 'form>answer' ELSE 'answer>form' END
    WHEN video <= form AND form <= answer THEN 'video>form>answer'
    WHEN video <= answer AND answer < form THEN 'video>answer>form'
    WHEN form < video AND video <= answer THEN 'form>video>answer'
    WHEN form <= answer AND answer < video THEN 'form>answer>video'
    WHEN answer < video AND video <= form THEN 'answer>video>form'
    ELSE 'answer>form>video' END AS path
  FROM s
)
SELECT path, count(*) AS customers, count(*) / (SELECT count(*) FROM campaign_fact) AS share FROM w GROUP BY path
