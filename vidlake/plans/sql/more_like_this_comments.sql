-- needs: comment_term_stats
, seeds AS (
  SELECT r.query_id, d.id AS seed_id, d.text FROM search_requests r JOIN comment_docs d ON d.id = r.seed_comment_id
), stf AS (
  SELECT query_id, term, count(*) AS tf
  FROM (SELECT query_id, unnest(regexp_extract_all(lower(text), '[\p{L}\p{M}\p{Nd}]+')) AS term FROM seeds) t
  GROUP BY query_id, term
), w AS (
  SELECT s.query_id, s.term, s.tf * (1 + ln((c.n_docs + 1.0) / (coalesce(d.df, 0) + 1.0))) AS w
  FROM stf s LEFT JOIN comment_term_df d ON d.term = s.term CROSS JOIN comment_corpus c
), kept AS (
  SELECT query_id, term FROM (
    SELECT *, row_number() OVER (PARTITION BY query_id ORDER BY w DESC, term) AS k FROM w) t
  WHERE k <= 50
), mm AS (
  SELECT query_id, greatest(1, floor(count(*) * 0.3)) AS min_match FROM kept GROUP BY query_id
), sc AS (
  SELECT k.query_id, st.id,
         sum(ln(1 + (st.n_docs - st.df + 0.5) / (st.df + 0.5)) * st.tf * 2.2
             / (st.tf + 1.2 * (0.25 + 0.75 * st.dl / st.avgdl))) AS score, count(*) AS matched
  FROM kept k JOIN comment_stats st ON st.term = k.term
  GROUP BY k.query_id, st.id
)
SELECT query_id, id, score, CAST(rk AS INTEGER) AS rank FROM (
  SELECT sc.*, row_number() OVER (PARTITION BY sc.query_id ORDER BY round(score, 6) DESC, id) AS rk
  FROM sc JOIN mm ON mm.query_id = sc.query_id WHERE matched >= min_match) t
WHERE rk <= 50
