-- definitions
vv_first AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY id ORDER BY export_seq) AS rn FROM video_vectors) t
  WHERE rn = 1
),
first_video_vectors AS (
  SELECT id,
         CASE WHEN regexp_full_match(title_embedding, '\s*\[[^\[\]]*\]\s*')
                   AND list_count(try_cast(title_embedding AS FLOAT[])) = 384
                   AND len(try_cast(title_embedding AS FLOAT[])) = 384
                   AND (list_max(try_cast(title_embedding AS FLOAT[])) > 0 OR list_min(try_cast(title_embedding AS FLOAT[])) < 0)
              THEN try_cast(title_embedding AS FLOAT[]) END AS title_embedding,
         CASE WHEN regexp_full_match(description_embedding, '\s*\[[^\[\]]*\]\s*')
                   AND list_count(try_cast(description_embedding AS FLOAT[])) = 384
                   AND len(try_cast(description_embedding AS FLOAT[])) = 384
                   AND (list_max(try_cast(description_embedding AS FLOAT[])) > 0 OR list_min(try_cast(description_embedding AS FLOAT[])) < 0)
              THEN try_cast(description_embedding AS FLOAT[]) END AS description_embedding,
         CASE WHEN regexp_full_match(topic_embedding, '\s*\[[^\[\]]*\]\s*')
                   AND list_count(try_cast(topic_embedding AS FLOAT[])) = 384
                   AND len(try_cast(topic_embedding AS FLOAT[])) = 384
                   AND (list_max(try_cast(topic_embedding AS FLOAT[])) > 0 OR list_min(try_cast(topic_embedding AS FLOAT[])) < 0)
              THEN try_cast(topic_embedding AS FLOAT[]) END AS topic_embedding
  FROM vv_first
),
cv_first AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY id ORDER BY export_seq) AS rn FROM comment_vectors) t
  WHERE rn = 1
),
first_comment_vectors AS (
  SELECT id,
         CASE WHEN regexp_full_match(comment_embedding, '\s*\[[^\[\]]*\]\s*')
                   AND list_count(try_cast(comment_embedding AS FLOAT[])) = 384
                   AND len(try_cast(comment_embedding AS FLOAT[])) = 384
                   AND (list_max(try_cast(comment_embedding AS FLOAT[])) > 0 OR list_min(try_cast(comment_embedding AS FLOAT[])) < 0)
              THEN try_cast(comment_embedding AS FLOAT[]) END AS comment_embedding
  FROM cv_first
),
video_docs AS (
  SELECT v.id, coalesce(v.title_raw, '') AS title_raw, coalesce(v.title_processed, '') AS title_processed,
         coalesce(v.description, '') AS description,
         coalesce(strftime(v.published_at, '%Y-%m-%dT%H:%M:%S'), '') AS published_at,
         coalesce(v.language, '') AS language, coalesce(v.duration, 0) AS duration,
         coalesce(v.view_count, 0) AS view_count, coalesce(v.like_count, 0) AS like_count,
         coalesce(v.comment_count, 0) AS comment_count, coalesce(v.thumbnails, '') AS thumbnails,
         coalesce(v.topic, '') AS topic, coalesce(v.id_channel, '') AS id_channel,
         coalesce(v.id_category, '') AS id_category,
         fv.title_embedding, fv.description_embedding, fv.topic_embedding
  FROM ld_videos v LEFT JOIN first_video_vectors fv ON fv.id = v.id
),
comment_docs AS (
  SELECT c.id, coalesce(c.text, '') AS text, coalesce(strftime(c.published_at, '%Y-%m-%d'), '') AS published_at,
         coalesce(c.like_count, 0) AS like_count, coalesce(c.sentiment_score, 0) AS sentiment_score,
         coalesce(c.id_video, '') AS id_video, fc.comment_embedding
  FROM ld_comments c LEFT JOIN first_comment_vectors fc ON fc.id = c.id
)
