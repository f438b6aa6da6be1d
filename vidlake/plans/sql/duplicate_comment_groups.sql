-- needs: duplicate_comment_sets
SELECT * FROM dup_groups
