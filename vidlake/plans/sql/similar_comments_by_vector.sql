-- needs: vector_parsing
, seeds AS (
  SELECT r.query_id, d.id AS seed_id, CAST(d.comment_embedding AS DOUBLE[]) AS qv
  FROM search_requests r JOIN comment_docs d ON d.id = r.seed_comment_id
  WHERE d.comment_embedding IS NOT NULL
), sc AS (
  SELECT s.query_id, s.seed_id, d.id, (1 + list_cosine_similarity(s.qv, CAST(d.comment_embedding AS DOUBLE[]))) / 2 AS score
  FROM seeds s JOIN comment_docs d ON d.comment_embedding IS NOT NULL
)
SELECT query_id, id, score, CAST(rk AS INTEGER) AS rank FROM (
  SELECT *, row_number() OVER (PARTITION BY query_id ORDER BY round(score, 6) DESC, id) AS rk FROM sc) t
WHERE rk <= 50 AND id <> seed_id
