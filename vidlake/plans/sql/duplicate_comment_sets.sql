-- definitions
dup_groups AS (
  SELECT text, count(*) AS frequency, min(published_at) AS first_date, max(published_at) AS last_date,
         count(DISTINCT id_video) AS videos, list_sort(list(DISTINCT id_video)) AS video_ids,
         avg(like_count) AS avg_likes
  FROM ld_comments GROUP BY text HAVING count(*) >= 2
),
dup_rows AS (
  SELECT c.id, c.text, c.id_video, c.published_at, c.like_count, g.frequency
  FROM ld_comments c JOIN dup_groups g ON c.text = g.text
)
