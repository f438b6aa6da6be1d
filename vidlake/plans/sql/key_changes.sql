-- definitions
loaded_keys AS (
  SELECT 'channel' AS entity, id FROM ld_channels UNION ALL SELECT 'category', id FROM ld_categories UNION ALL SELECT 'video', id FROM ld_videos
),
firsts AS (
  SELECT * FROM parent_changes SEMI JOIN loaded_keys k ON k.entity = parent_changes.entity AND k.id = parent_changes.old_id
  QUALIFY row_number() OVER (PARTITION BY parent_changes.entity, old_id ORDER BY change_id) = 1
),
renames AS (
  SELECT entity, old_id, new_id FROM firsts ANTI JOIN loaded_keys k ON k.entity = firsts.entity AND k.id = firsts.new_id
  WHERE new_id IS NOT NULL QUALIFY row_number() OVER (PARTITION BY firsts.entity, new_id ORDER BY change_id) = 1
),
moves AS (
  SELECT * FROM renames UNION ALL
  SELECT entity, old_id, new_id FROM firsts
  WHERE new_id IS NULL AND NOT (entity = 'channel' AND old_id IN (SELECT id_channel FROM ld_videos)) AND NOT (entity = 'video' AND old_id IN (SELECT id_video FROM ld_comments))
)
