-- needs: duplicate_comment_sets
, best AS (
  SELECT *, row_number() OVER (ORDER BY frequency DESC, text) AS rk FROM dup_groups
), ex AS (
  SELECT text, list_sort(list(id)) AS example_ids FROM (
    SELECT text, id, row_number() OVER (PARTITION BY text ORDER BY id) AS k FROM dup_rows) t
  WHERE k <= 5 GROUP BY text
)
SELECT CAST(b.rk AS INTEGER) AS rank, b.text,
       CASE WHEN length(b.text) > 30 THEN substring(b.text, 1, 30) || '...' ELSE b.text END AS label,
       b.frequency, b.videos, b.first_date, b.last_date, b.avg_likes, e.example_ids
FROM best b LEFT JOIN ex e ON e.text = b.text
WHERE b.rk <= 15
