-- needs: vector_parsing, graph_tables
SELECT 'category' AS target, count(*) AS rows FROM ld_categories
UNION ALL SELECT 'channel', count(*) FROM ld_channels
UNION ALL SELECT 'video', count(*) FROM ld_videos
UNION ALL SELECT 'comment', count(*) FROM ld_comments
UNION ALL SELECT 'video_documents', count(*) FROM video_docs
UNION ALL SELECT 'comment_documents', count(*) FROM comment_docs
UNION ALL SELECT 'channel_documents', count(*) FROM ld_channels
UNION ALL SELECT 'triples', count(*) FROM built_triples
