-- definitions
-- needs: vector_parsing
video_fields AS (
  SELECT id, 'title_raw' AS field, title_raw AS txt FROM video_docs
  UNION ALL SELECT id, 'topic', topic FROM video_docs
  UNION ALL SELECT id, 'description', description FROM video_docs
),
video_toks AS (
  SELECT id, field, regexp_extract_all(lower(txt), '[\p{L}\p{M}\p{Nd}]+') AS toks FROM video_fields
),
video_corpus AS (SELECT field, count(*) AS n_docs, avg(len(toks)) AS avgdl FROM video_toks GROUP BY field),
video_post AS (
  SELECT field, id, term, count(*) AS tf, any_value(dl) AS dl
  FROM (SELECT field, id, len(toks) AS dl, unnest(toks) AS term FROM video_toks) t
  GROUP BY field, id, term
),
video_stats AS (
  SELECT p.field, p.id, p.term, p.tf, p.dl, d.df, c.n_docs, c.avgdl
  FROM video_post p
  JOIN (SELECT field, term, count(*) AS df FROM video_post GROUP BY field, term) d ON d.field = p.field AND d.term = p.term
  JOIN video_corpus c ON c.field = p.field
),
sv_seeds AS (
  SELECT r.query_id, r.seed_video_id AS seed_id, v.id_channel
  FROM search_requests r JOIN ld_videos v ON v.id = r.seed_video_id
),
sv_stats AS (
  SELECT s.*, v.id_channel FROM video_stats s JOIN ld_videos v ON v.id = s.id WHERE s.field IN ('topic', 'title_raw')
),
sv_scored AS (
  SELECT sd.query_id, sd.seed_id, c.id,
         sum(CASE WHEN c.field = 'title_raw' THEN 2.0 ELSE 1.0 END * q.tf
             * ln(1 + (c.n_docs - c.df + 0.5) / (c.df + 0.5)) * c.tf * 2.2
             / (c.tf + 1.2 * (0.25 + 0.75 * c.dl / c.avgdl))) AS score
  FROM sv_seeds sd JOIN sv_stats q ON q.id = sd.seed_id
  JOIN sv_stats c ON c.field = q.field AND c.term = q.term AND c.id_channel = sd.id_channel
  GROUP BY sd.query_id, sd.seed_id, c.id
),
similar_videos AS (
  SELECT query_id, seed_id, id, score, CAST(rk AS INTEGER) AS rank FROM (
    SELECT *, row_number() OVER (PARTITION BY query_id ORDER BY round(score, 6) DESC, id) AS rk FROM sv_scored) t
  WHERE rk <= 10 AND id <> seed_id
)
