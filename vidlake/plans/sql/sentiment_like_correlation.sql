, s AS (
  SELECT ch.name AS channel, c.like_count::DOUBLE AS x, c.sentiment_score::DOUBLE AS y
  FROM ld_comments c JOIN ld_videos v ON c.id_video = v.id JOIN ld_channels ch ON v.id_channel = ch.id
  WHERE c.like_count IS NOT NULL AND c.sentiment_score IS NOT NULL
)
SELECT channel, CASE WHEN stddev_pop(x) = 0 OR stddev_pop(y) = 0 THEN NULL ELSE round(corr(x, y), 3) END AS r,
       count(*) AS n
FROM s GROUP BY channel HAVING count(*) >= 30
