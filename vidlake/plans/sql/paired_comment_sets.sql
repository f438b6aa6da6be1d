-- needs: nearest_allowed_video_pairs
, wv AS (SELECT id, id_video, comment_embedding FROM comment_docs WHERE comment_embedding IS NOT NULL),
  cnt AS (SELECT id_video, count(*) AS n FROM wv GROUP BY id_video),
  kept AS (
  SELECT p.* FROM nearest_pairs p
  JOIN cnt a ON a.id_video = p.seed_id JOIN cnt b ON b.id_video = p.neighbour_id
  WHERE a.n >= 10 AND b.n >= 10
)
SELECT k.query_id, 'seed' AS role, w.id_video, w.id, w.comment_embedding FROM kept k JOIN wv w ON w.id_video = k.seed_id
UNION ALL
SELECT k.query_id, 'neighbour', w.id_video, w.id, w.comment_embedding FROM kept k JOIN wv w ON w.id_video = k.neighbour_id
