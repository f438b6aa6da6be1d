-- Loaded tables of one feed folder, written as plain SQL over the raw feeds.
-- Each query file of this folder is appended to these definitions.
ld_categories AS (
  SELECT id, title, assignable, channel_id FROM (
    SELECT id, title, coalesce(assignable, false) AS assignable, channel_id,
           row_number() OVER (PARTITION BY id ORDER BY fetched_at DESC, title DESC NULLS LAST,
                              coalesce(assignable, false) DESC, channel_id DESC NULLS LAST) AS rn
    FROM category_feed WHERE id IS NOT NULL) t
  WHERE rn = 1
),
ch_rows AS (
  SELECT id, name, language, description, subscriber_count, banner,
         CASE WHEN custom_url IS NOT NULL AND custom_url <> '' THEN custom_url ELSE handle END AS category_link,
         handle, fetched_at,
         CASE WHEN id IS NULL OR id = '' THEN 'missing_id'
              WHEN name IS NULL OR name = '' OR banner IS NULL OR banner = '' OR subscriber_count IS NULL
                THEN 'missing_field' END AS reason
  FROM channel_feed
),
ld_channels_h AS (
  SELECT id, name, language, description, subscriber_count, banner, category_link, handle FROM (
    SELECT *, row_number() OVER (PARTITION BY id ORDER BY fetched_at DESC, subscriber_count DESC, name DESC,
                                 language DESC NULLS LAST, description DESC NULLS LAST, banner DESC,
                                 category_link DESC NULLS LAST, handle DESC NULLS LAST) AS rn
    FROM ch_rows WHERE reason IS NULL) t
  WHERE rn = 1
),
ld_channels AS (
  SELECT id, name, language, description, subscriber_count, banner, category_link FROM ld_channels_h
),
first_title AS (
  SELECT id, title FROM (
    SELECT id, snippet.title AS title,
           row_number() OVER (PARTITION BY id ORDER BY fetched_at, snippet.title NULLS FIRST) AS rn
    FROM video_api WHERE id IS NOT NULL) t
  WHERE rn = 1
),
latest_summary AS (
  SELECT id, summary FROM (
    SELECT video_id AS id, summary,
           row_number() OVER (PARTITION BY video_id ORDER BY generated_at DESC, summary DESC NULLS LAST) AS rn
    FROM video_summaries) t
  WHERE rn = 1
),
ld_topics AS (
  SELECT f.id,
         substring(coalesce(nullif(replace(
             regexp_replace(regexp_replace(s.summary, '(?s)This are the title and description.*?\.', '', 'g'),
                            '(?s)Here you.*?:', '', 'g'),
             '(do not take in count urls and social media)', ''), ''), f.title), 1, 500) AS topic
  FROM first_title f LEFT JOIN latest_summary s ON s.id = f.id
),
vi AS (
  SELECT id, fetched_at, snippet.title AS title, snippet.description AS description,
         snippet.publishedAt AS published_raw, snippet.categoryId AS id_category, snippet.channelId AS id_channel,
         coalesce(snippet.defaultAudioLanguage, snippet.defaultLanguage, '') AS language,
         snippet.thumbnails."default".url AS thumb_url, statistics.viewCount AS views_raw,
         statistics.likeCount AS likes_raw, statistics.commentCount AS comments_raw,
         contentDetails.duration AS duration_raw
  FROM video_api
),
v_rows AS (
  SELECT vi.*,
         CASE WHEN vi.id IS NULL OR vi.id = '' THEN 'missing_id'
              WHEN vi.title IS NULL OR vi.id_channel IS NULL THEN 'missing_field'
              WHEN c.id IS NULL THEN 'unknown_parent' END AS reason
  FROM vi LEFT JOIN ld_channels c ON vi.id_channel = c.id
  WHERE coalesce(vi.id_category, '') IN ('27', '28', '35')
),
v_pick AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY id ORDER BY fetched_at, title NULLS FIRST, description NULLS FIRST,
                                 published_raw NULLS FIRST, id_category NULLS FIRST, id_channel NULLS FIRST) AS rn
    FROM v_rows WHERE reason IS NULL) t
  WHERE rn = 1
),
ld_videos AS (
  SELECT v.id, v.title AS title_raw, v.title AS title_processed, v.description,
         CASE WHEN regexp_full_match(v.published_raw, '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d+)?Z')
                THEN try_cast(rtrim(v.published_raw, 'Z') AS TIMESTAMP)
              WHEN regexp_full_match(v.published_raw, '\d{1,15}')
                THEN epoch_ms(CAST(v.published_raw AS BIGINT)) END AS published_at,
         v.language,
         CASE WHEN regexp_full_match(v.duration_raw, 'P(\d+D)?(T(\d+H)?(\d+M)?(\d+S)?)?')
                   AND v.duration_raw <> 'P' AND NOT suffix(v.duration_raw, 'T')
              THEN coalesce(try_cast(regexp_extract(v.duration_raw, '(\d+)D', 1) AS BIGINT), 0) * 86400
                 + coalesce(try_cast(regexp_extract(v.duration_raw, '(\d+)H', 1) AS BIGINT), 0) * 3600
                 + coalesce(try_cast(regexp_extract(v.duration_raw, '(\d+)M', 1) AS BIGINT), 0) * 60
                 + coalesce(try_cast(regexp_extract(v.duration_raw, '(\d+)S', 1) AS BIGINT), 0) END AS duration,
         CASE WHEN regexp_full_match(v.views_raw, '\s*[+-]?\d+\s*') THEN try_cast(v.views_raw AS BIGINT) ELSE 0 END
           AS view_count,
         CASE WHEN regexp_full_match(v.likes_raw, '\s*[+-]?\d+\s*') THEN try_cast(v.likes_raw AS BIGINT) ELSE 0 END
           AS like_count,
         coalesce(v.thumb_url, 'No thumbnail available') AS thumbnails,
         CASE WHEN regexp_full_match(v.comments_raw, '\s*[+-]?\d+\s*') THEN try_cast(v.comments_raw AS BIGINT) ELSE 0 END
           AS comment_count,
         t.topic, v.id_channel, v.id_category
  FROM v_pick v LEFT JOIN ld_topics t ON t.id = v.id
),
c_rows AS (
  SELECT f.*,
         CASE WHEN f.id IS NULL OR f.id = '' THEN 'missing_id'
              WHEN f.id_video IS NULL OR f.id_video = '' OR f.sentiment_score IS NULL THEN 'missing_field'
              WHEN v.id IS NULL THEN 'unknown_parent' END AS reason
  FROM comment_feed f LEFT JOIN (SELECT id FROM ld_videos) v ON f.id_video = v.id
),
c_pick AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY id ORDER BY export_seq) AS rn FROM c_rows WHERE reason IS NULL) t
  WHERE rn = 1
),
ld_comments AS (
  SELECT id, coalesce(text, '') AS text,
         CASE WHEN regexp_full_match(split_part(published_at, 'T', 1), '\d{4}-\d{2}-\d{2}')
              THEN try_cast(split_part(published_at, 'T', 1) AS DATE) END AS published_at,
         coalesce(CAST(trunc(try_cast(like_count AS DOUBLE)) AS BIGINT), 0) AS like_count,
         CAST(sentiment_score AS INTEGER) AS sentiment_score, id_video
  FROM c_pick
),
ld_rejects AS (
  SELECT 'channel' AS entity, id, reason FROM ch_rows WHERE reason IS NOT NULL
  UNION ALL SELECT 'video', id, reason FROM v_rows WHERE reason IS NOT NULL
  UNION ALL SELECT 'comment', id, reason FROM c_rows WHERE reason IS NOT NULL
)
