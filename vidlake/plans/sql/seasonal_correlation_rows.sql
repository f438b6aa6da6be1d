-- definitions
season_rows AS (
  SELECT c.name AS channel,
         CASE WHEN month(v.published_at) IN (7, 8) THEN 'vacaciones' ELSE 'escolar' END AS period,
         v.like_count::DOUBLE AS x, v.comment_count::DOUBLE AS y
  FROM ld_videos v JOIN ld_channels c ON v.id_channel = c.id
  WHERE v.published_at IS NOT NULL AND v.like_count IS NOT NULL AND v.comment_count IS NOT NULL
),
season_corr AS (
  SELECT channel, period,
         CASE WHEN stddev_pop(x) = 0 OR stddev_pop(y) = 0 THEN NULL ELSE round(corr(x, y), 3) END AS r,
         count(*) AS n
  FROM season_rows GROUP BY channel, period HAVING count(*) >= 5
)
