-- needs: graph_tables
, c AS (
  SELECT n.o AS channel_name, count(DISTINCT g.video) AS videos
  FROM g_videos g
  JOIN built_triples ch ON ch.s = g.video AND ch.p = 'http://kb.example.org/prop/direct/P123'
  JOIN built_triples n ON n.s = ch.o AND n.p = 'http://schema.org/name'
  GROUP BY n.o
)
SELECT CAST(row_number() OVER (ORDER BY videos DESC, channel_name) AS INTEGER) AS rank, channel_name, videos
FROM c ORDER BY videos DESC, channel_name LIMIT 10
