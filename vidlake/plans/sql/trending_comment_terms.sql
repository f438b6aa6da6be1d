, dated AS (
  SELECT id, CAST(date_trunc('month', published_at) AS DATE) AS month, regexp_extract_all(lower(text), '[\p{L}\p{M}\p{Nd}]+') AS toks
  FROM ld_comments WHERE published_at IS NOT NULL
),
sizes AS (SELECT month, count(*) AS n FROM dated GROUP BY month),
held AS (SELECT month, term, count(*) AS a FROM (SELECT month, id, unnest(list_distinct(toks)) AS term FROM dated) t GROUP BY month, term),
both_months AS (
  SELECT h.month, h.term, h.a, coalesce(p.a, 0) AS b, s.n, q.n AS m, (h.a + coalesce(p.a, 0)) / (s.n + q.n) AS share
  FROM held h JOIN sizes s ON s.month = h.month
  JOIN sizes q ON q.month = CAST(h.month - INTERVAL 1 MONTH AS DATE)
  LEFT JOIN held p ON p.month = q.month AND p.term = h.term
),
risen AS (
  SELECT *, (a / n - b / m) / sqrt(share * (1 - share) * (1 / n + 1 / m)) AS rise FROM both_months WHERE share < 1
),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY month ORDER BY round(rise, 6) DESC, term) AS rank FROM risen WHERE round(rise, 6) > 0
)
SELECT month, term, a AS comments, b AS comments_before, rise, CAST(rank AS INTEGER) AS rank FROM ranked WHERE rank <= 20
