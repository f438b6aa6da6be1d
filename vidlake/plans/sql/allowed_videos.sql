SELECT id, title_raw, topic, id_channel, view_count FROM ld_videos
WHERE id IN (SELECT video_id FROM video_allow_list)
