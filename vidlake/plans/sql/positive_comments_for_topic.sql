-- needs: request_vectors
, qual AS (
  SELECT id, CAST(comment_embedding AS DOUBLE[]) AS v FROM comment_docs WHERE like_count >= 5 AND sentiment_score >= 1
), sc AS (
  SELECT q.query_id, c.id, CASE WHEN c.v IS NULL THEN 0.0 ELSE list_cosine_similarity(q.qv, c.v) + 1 END AS score
  FROM req_vec q JOIN qual c ON true
  WHERE q.qv IS NOT NULL
), hits AS (SELECT count(*) AS total_hits FROM qual)
SELECT query_id, id, score, score - 1 AS similarity, CAST(rk AS INTEGER) AS rank, total_hits FROM (
  SELECT *, row_number() OVER (PARTITION BY query_id ORDER BY round(score, 6) DESC, id) AS rk FROM sc) t
CROSS JOIN hits
WHERE rk <= 20
