-- needs: duplicate_comment_sets
SELECT coalesce(sum(frequency), 0)::BIGINT AS duplicated_comments, count(*) AS groups,
       max(frequency) AS max_frequency, avg(frequency) AS mean_frequency
FROM dup_groups
