-- needs: graph_tables
, pc AS (
  SELECT ch.o AS channel, max(TRY_CAST(v.o AS BIGINT)) AS max_views, max(TRY_CAST(lk.o AS BIGINT)) AS max_likes
  FROM g_local ch
  LEFT JOIN g_local v ON v.s = ch.s AND v.p = 'http://kb.example.org/prop/direct/P5436'
  LEFT JOIN g_local lk ON lk.s = ch.s AND lk.p = 'http://kb.example.org/prop/direct/P10649'
  WHERE ch.p = 'http://kb.example.org/prop/direct/P123'
  GROUP BY ch.o
), b AS (
  SELECT s AS entity, try_cast(split_part(o, 'T', 1) AS DATE) AS birth_date FROM g_ext
  WHERE p = 'http://kb.example.org/prop/direct/P569'
)
SELECT DISTINCT l.channel, l.channel_name, l.entity, b.birth_date, pc.max_views, pc.max_likes,
       CASE WHEN pc.max_views <> 0 THEN pc.max_likes::DOUBLE / pc.max_views END AS ratio
FROM links l JOIN pc ON pc.channel = l.channel JOIN b ON b.entity = l.entity
WHERE l.channel_name IS NOT NULL AND b.birth_date IS NOT NULL
