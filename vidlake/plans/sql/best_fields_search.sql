-- needs: video_term_stats
, q AS (
  SELECT query_id, term, count(*) AS qtf
  FROM (SELECT query_id, unnest(regexp_extract_all(lower(query_text), '[\p{L}\p{M}\p{Nd}]+')) AS term
        FROM search_requests) t
  GROUP BY query_id, term
), s AS (
  SELECT q.query_id, st.id, st.field,
         sum(q.qtf * ln(1 + (st.n_docs - st.df + 0.5) / (st.df + 0.5)) * st.tf * 2.2
             / (st.tf + 1.2 * (0.25 + 0.75 * st.dl / st.avgdl))) AS s
  FROM q JOIN video_stats st ON st.term = q.term
  WHERE st.field IN ('title_raw', 'topic')
  GROUP BY q.query_id, st.id, st.field
), sc AS (
  SELECT query_id, id, max(CASE WHEN field = 'title_raw' THEN 2 * s ELSE s END) AS score FROM s GROUP BY query_id, id
)
SELECT query_id, id, score, CAST(rk AS INTEGER) AS rank FROM (
  SELECT *, row_number() OVER (PARTITION BY query_id ORDER BY round(score, 6) DESC, id) AS rk FROM sc) t
WHERE rk <= 10
