-- needs: key_changes
SELECT entity AS target, old_id AS id, 'delete' AS action FROM moves WHERE entity IN ('channel', 'video')
UNION ALL
SELECT entity, new_id, 'insert' FROM moves WHERE entity IN ('channel', 'video') AND new_id IS NOT NULL
UNION ALL
SELECT 'video', t.id, 'replace'
FROM ld_videos t LEFT JOIN moves c ON c.entity = 'channel' AND c.old_id = t.id_channel LEFT JOIN moves g ON g.entity = 'category' AND g.old_id = t.id_category
WHERE t.id NOT IN (SELECT old_id FROM moves WHERE entity = 'video')
  AND (coalesce(c.new_id, '') <> coalesce(c.old_id, '') OR coalesce(g.new_id, '') <> coalesce(g.old_id, ''))
UNION ALL
SELECT 'comment', t.id, 'replace' FROM ld_comments t JOIN moves v ON v.entity = 'video' AND v.old_id = t.id_video
