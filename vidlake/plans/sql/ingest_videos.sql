SELECT * FROM ld_videos
