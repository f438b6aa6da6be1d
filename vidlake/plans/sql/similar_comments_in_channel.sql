-- needs: vector_parsing
, cv AS (
  SELECT d.id, CAST(d.comment_embedding AS DOUBLE[]) AS v, vv.id_channel
  FROM comment_docs d JOIN ld_videos vv ON vv.id = d.id_video
), seeds AS (
  SELECT r.query_id, c.id AS seed_id, c.v AS qv, c.id_channel
  FROM search_requests r JOIN cv c ON c.id = r.seed_comment_id
  WHERE c.v IS NOT NULL
), sc AS (
  SELECT s.query_id, s.seed_id, c.id, (1 + list_cosine_similarity(s.qv, c.v)) / 2 AS score
  FROM seeds s JOIN cv c ON c.id_channel = s.id_channel AND c.v IS NOT NULL
)
SELECT query_id, id, score, CAST(rk AS INTEGER) AS rank FROM (
  SELECT *, row_number() OVER (PARTITION BY query_id ORDER BY round(score, 6) DESC, id) AS rk FROM sc) t
WHERE rk <= 50 AND id <> seed_id
