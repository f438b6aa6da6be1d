-- needs: graph_tables
, s1 AS (SELECT * FROM top_per_channel_category WHERE channel IN (SELECT channel FROM links)),
  s2 AS (
  SELECT g.continent_group, s1.category_name, s1.title, s1.channel_name, s1.views,
         row_number() OVER (PARTITION BY g.continent_group, s1.category_name
                            ORDER BY s1.views DESC, s1.title, s1.channel_name) AS k
  FROM s1 JOIN channel_group g ON g.channel = s1.channel
)
SELECT continent_group, category_name, title, channel_name, views FROM s2 WHERE k = 1
