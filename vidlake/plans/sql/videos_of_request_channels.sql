SELECT r.query_id, v.id, v.title_raw, v.published_at, v.view_count,
       CAST(row_number() OVER (PARTITION BY r.query_id ORDER BY v.id) AS INTEGER) AS position
FROM search_requests r JOIN ld_videos v ON v.id_channel = r.channel_id
