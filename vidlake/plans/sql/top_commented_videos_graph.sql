-- needs: graph_tables
, v AS (
  SELECT DISTINCT g.video, t.o AS title, TRY_CAST(c.o AS BIGINT) AS comments, n.o AS channel_name
  FROM g_videos g
  JOIN built_triples c ON c.s = g.video AND c.p = 'http://kb.example.org/prop/direct/P10651'
  JOIN built_triples t ON t.s = g.video AND t.p = 'http://kb.example.org/prop/direct/P1476'
  JOIN built_triples ch ON ch.s = g.video AND ch.p = 'http://kb.example.org/prop/direct/P123'
  JOIN built_triples n ON n.s = ch.o AND n.p = 'http://schema.org/name'
)
SELECT CAST(row_number() OVER (ORDER BY comments DESC, video, title, channel_name) AS INTEGER) AS rank,
       video, title, comments, channel_name
FROM v ORDER BY comments DESC, video, title, channel_name LIMIT 20
