WITH cur AS (SELECT * FROM user_territory QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY change_id DESC) = 1),
stamps AS (SELECT user_id, arg_min(changed_at, change_id) AS created, count(*) AS n FROM user_territory GROUP BY user_id),
p AS (SELECT user_id, 'region' AS kind, regexp_replace(x, '^\s+|\s+$', '', 'g') AS name, i FROM (SELECT user_id, unnest(string_split(coalesce(region_name, ''), ',')) AS x, generate_subscripts(string_split(coalesce(region_name, ''), ','), 1) AS i FROM cur)
      UNION ALL SELECT user_id, 'zone' AS kind, regexp_replace(x, '^\s+|\s+$', '', 'g') AS name, i FROM (SELECT user_id, unnest(string_split(coalesce(location, ''), ',')) AS x, generate_subscripts(string_split(coalesce(location, ''), ','), 1) AS i FROM cur)),
l AS (SELECT user_id, kind, list(name ORDER BY i) FILTER (WHERE name <> '') AS names FROM p GROUP BY user_id, kind)
SELECT cur.user_id,
  coalesce((SELECT names FROM l WHERE l.user_id = cur.user_id AND kind = 'region'), []) AS regions,
  coalesce((SELECT names FROM l WHERE l.user_id = cur.user_id AND kind = 'zone'), []) AS zones,
  array_to_string(coalesce((SELECT names FROM l WHERE l.user_id = cur.user_id AND kind = 'region'), []), ', ') AS region_text,
  array_to_string(coalesce((SELECT names FROM l WHERE l.user_id = cur.user_id AND kind = 'zone'), []), ', ') AS zone_text,
  stamps.created,
  CASE WHEN stamps.n >= 2 THEN cur.changed_at END AS modified
FROM cur JOIN stamps USING (user_id)
