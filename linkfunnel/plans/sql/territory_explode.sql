WITH cur AS (SELECT * FROM user_territory QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY change_id DESC) = 1),
p AS (SELECT user_id, 'region' AS kind, regexp_replace(x, '^\s+|\s+$', '', 'g') AS name, i FROM (SELECT user_id, unnest(string_split(coalesce(region_name, ''), ',')) AS x, generate_subscripts(string_split(coalesce(region_name, ''), ','), 1) AS i FROM cur)
      UNION ALL SELECT user_id, 'zone' AS kind, regexp_replace(x, '^\s+|\s+$', '', 'g') AS name, i FROM (SELECT user_id, unnest(string_split(coalesce(location, ''), ',')) AS x, generate_subscripts(string_split(coalesce(location, ''), ','), 1) AS i FROM cur))
SELECT user_id, kind, CAST(row_number() OVER (PARTITION BY user_id, kind ORDER BY i) AS INTEGER) AS position, name
FROM p WHERE name <> ''
