-- needs: nearest_allowed_video_pairs
SELECT * FROM nearest_pairs
