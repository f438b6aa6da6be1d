-- needs: key_changes
SELECT 'video' AS child, CASE WHEN v.old_id IS NULL THEN t.id ELSE v.new_id END AS id, CASE WHEN c.old_id IS NULL THEN t.id_channel ELSE c.new_id END AS id_channel,
       CASE WHEN g.old_id IS NULL THEN t.id_category ELSE g.new_id END AS id_category, NULL AS id_video
FROM ld_videos t LEFT JOIN moves v ON v.entity = 'video' AND v.old_id = t.id LEFT JOIN moves c ON c.entity = 'channel' AND c.old_id = t.id_channel
LEFT JOIN moves g ON g.entity = 'category' AND g.old_id = t.id_category
WHERE v.old_id IS NULL OR v.new_id IS NOT NULL
UNION ALL
SELECT 'comment', t.id, NULL, NULL, CASE WHEN v.old_id IS NULL THEN t.id_video ELSE v.new_id END
FROM ld_comments t LEFT JOIN moves v ON v.entity = 'video' AND v.old_id = t.id_video
