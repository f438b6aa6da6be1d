-- Per-entity counts of one load into empty targets.
, counts AS (
  SELECT 'category' AS entity, (SELECT count(*) FROM category_feed) AS input_rows,
         (SELECT count(*) FROM ld_categories) AS inserted, 0 AS rejected, 0 AS filtered
  UNION ALL SELECT 'channel', (SELECT count(*) FROM channel_feed), (SELECT count(*) FROM ld_channels),
         (SELECT count(*) FROM ld_rejects WHERE entity = 'channel'), 0
  UNION ALL SELECT 'video', (SELECT count(*) FROM video_api), (SELECT count(*) FROM ld_videos),
         (SELECT count(*) FROM ld_rejects WHERE entity = 'video'),
         (SELECT count(*) FROM vi WHERE coalesce(id_category, '') NOT IN ('27', '28', '35'))
  UNION ALL SELECT 'comment', (SELECT count(*) FROM comment_feed), (SELECT count(*) FROM ld_comments),
         (SELECT count(*) FROM ld_rejects WHERE entity = 'comment'), 0
)
SELECT entity, input_rows, inserted, input_rows - inserted - rejected - filtered AS duplicates,
       rejected, filtered,
       CASE WHEN input_rows > 0 THEN round(inserted / input_rows, 4) END AS success_rate
FROM counts
