-- needs: graph_tables
, subs AS (
  SELECT s AS channel, max(TRY_CAST(o AS BIGINT)) AS subscribers FROM g_local
  WHERE p = 'http://kb.example.org/prop/direct/P3744' GROUP BY s
)
SELECT g.continent_group, count(DISTINCT g.channel) AS num_channels, CAST(sum(s.subscribers) AS BIGINT) AS total_subscribers
FROM channel_group g JOIN subs s ON s.channel = g.channel
GROUP BY g.continent_group
