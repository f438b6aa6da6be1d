SELECT r.query_id, c.id, c.text, c.like_count, c.sentiment_score,
       CAST(row_number() OVER (PARTITION BY r.query_id ORDER BY c.id) AS INTEGER) AS position
FROM search_requests r JOIN ld_comments c ON c.id_video = r.seed_video_id
