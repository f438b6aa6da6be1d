, h AS (SELECT handle, min(id) AS cid FROM ld_channels_h WHERE handle IS NOT NULL GROUP BY handle),
  nm AS (SELECT name, min(id) AS cid FROM ld_channels_h GROUP BY name),
  r AS (
  SELECT r.request_id,
         (SELECT cid FROM h WHERE starts_with(r.preferred_key, '@') AND h.handle = r.preferred_key) AS c1,
         (SELECT cid FROM h WHERE r.preferred_key <> '' AND NOT contains(r.preferred_key, '@')
                              AND h.handle = '@' || r.preferred_key) AS c2,
         (SELECT cid FROM nm WHERE nm.name = r.display_name) AS c3,
         (SELECT id FROM ld_channels_h c WHERE c.id = r.fallback_id) AS c4
  FROM channel_requests r
)
SELECT request_id, coalesce(c1, c2, c3, c4) AS channel_id,
       CASE WHEN c1 IS NOT NULL THEN 'handle' WHEN c2 IS NOT NULL THEN 'username'
            WHEN c3 IS NOT NULL THEN 'name' WHEN c4 IS NOT NULL THEN 'fallback' END AS matched_by
FROM r
