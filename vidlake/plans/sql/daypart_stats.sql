, b AS (
  SELECT CASE WHEN h < 6 THEN '00-06' WHEN h < 12 THEN '06-12' WHEN h < 18 THEN '12-18' ELSE '18-24' END AS daypart,
         like_count::DOUBLE AS likes, comment_count::DOUBLE AS comments,
         CASE WHEN comment_count > 0 THEN like_count::DOUBLE / comment_count END AS ratio
  FROM (SELECT *, hour(timezone('Europe/Madrid', timezone('UTC', published_at))) AS h
        FROM ld_videos WHERE published_at IS NOT NULL) t
)
SELECT daypart, count(*) AS num_videos, round(avg(ratio), 2) AS avg_likes_per_comment,
       round(stddev_samp(ratio), 2) AS sd_likes_per_comment, round(avg(likes), 2) AS avg_likes,
       round(stddev_samp(likes), 2) AS sd_likes, round(avg(comments), 2) AS avg_comments,
       round(stddev_samp(comments), 2) AS sd_comments
FROM b GROUP BY daypart
