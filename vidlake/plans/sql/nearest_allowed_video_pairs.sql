-- definitions
-- needs: vector_parsing
nav_seeds AS (
  SELECT r.query_id, d.id AS seed_id, CAST(d.title_embedding AS DOUBLE[]) AS qv
  FROM search_requests r JOIN video_docs d ON d.id = r.seed_video_id
  WHERE d.title_embedding IS NOT NULL
),
nav_scored AS (
  SELECT s.query_id, s.seed_id, d.id AS neighbour_id,
         (1 + list_cosine_similarity(s.qv, CAST(d.title_embedding AS DOUBLE[]))) / 2 AS score
  FROM nav_seeds s JOIN video_docs d
    ON d.title_embedding IS NOT NULL AND d.id <> s.seed_id
   AND d.id IN (SELECT video_id FROM video_allow_list)
),
nearest_pairs AS (
  SELECT query_id, seed_id, neighbour_id, score FROM (
    SELECT *, row_number() OVER (PARTITION BY query_id ORDER BY round(score, 6) DESC, neighbour_id) AS rk
    FROM nav_scored) t
  WHERE rk = 1
)
