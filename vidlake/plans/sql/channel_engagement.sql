, g AS (
  SELECT c.name AS channel, round(avg(v.duration) / 60, 2) AS avg_minutes, round(avg(v.like_count), 2) AS avg_likes,
         round(avg(v.comment_count), 2) AS avg_comments
  FROM ld_videos v JOIN ld_channels c ON v.id_channel = c.id
  WHERE v.duration IS NOT NULL AND v.like_count IS NOT NULL AND v.comment_count IS NOT NULL
  GROUP BY c.name
)
SELECT channel, avg_minutes, avg_likes, avg_comments,
       CASE WHEN avg_likes <> 0 THEN avg_minutes / avg_likes END AS minutes_per_like,
       CASE WHEN avg_comments <> 0 THEN avg_minutes / avg_comments END AS minutes_per_comment
FROM g
