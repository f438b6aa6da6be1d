-- needs: video_term_stats
SELECT query_id, seed_id, id, score, rank FROM similar_videos
