SELECT * FROM ld_comments
