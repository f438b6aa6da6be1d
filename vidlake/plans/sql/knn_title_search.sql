-- needs: request_vectors
, sc AS (
  SELECT q.query_id, d.id,
         (1 + list_cosine_similarity(q.qv, CAST(d.title_embedding AS DOUBLE[]))) / 2 AS score
  FROM req_vec q JOIN video_docs d ON d.title_embedding IS NOT NULL
  WHERE q.qv IS NOT NULL
)
SELECT query_id, id, score, CAST(rk AS INTEGER) AS rank FROM (
  SELECT *, row_number() OVER (PARTITION BY query_id ORDER BY round(score, 6) DESC, id) AS rk FROM sc) t
WHERE rk <= 10
