-- definitions
-- needs: vector_parsing
comment_toks AS (
  SELECT id, id_video, regexp_extract_all(lower(text), '[\p{L}\p{M}\p{Nd}]+') AS toks FROM comment_docs
),
comment_corpus AS (SELECT count(*) AS n_docs, avg(len(toks)) AS avgdl FROM comment_toks),
comment_post AS (
  SELECT id, term, count(*) AS tf, any_value(dl) AS dl
  FROM (SELECT id, len(toks) AS dl, unnest(toks) AS term FROM comment_toks) t
  GROUP BY id, term
),
comment_stats AS (
  SELECT p.id, p.term, p.tf, p.dl, d.df, c.n_docs, c.avgdl
  FROM comment_post p JOIN (SELECT term, count(*) AS df FROM comment_post GROUP BY term) d ON d.term = p.term
  CROSS JOIN comment_corpus c
),
comment_term_df AS (SELECT term, max(df) AS df FROM comment_stats GROUP BY term)
