-- needs: request_vectors, video_term_stats
, vsc AS (
  SELECT q.query_id, d.id,
         (1 + list_cosine_similarity(q.qv, CAST(d.topic_embedding AS DOUBLE[]))) / 2 AS score
  FROM req_vec q JOIN video_docs d
    ON d.topic_embedding IS NOT NULL
   AND (q.channel_id IS NULL OR d.id_channel = q.channel_id)
   AND (q.language IS NULL OR d.language = q.language)
  WHERE q.qv IS NOT NULL
), vtop AS (
  SELECT query_id, id, score, CAST(rk AS INTEGER) AS rank, 'vector' AS source FROM (
    SELECT *, row_number() OVER (PARTITION BY query_id ORDER BY round(score, 6) DESC, id) AS rk FROM vsc) t
  WHERE rk <= 10
), missing AS (
  SELECT * FROM search_requests WHERE query_id NOT IN (SELECT query_id FROM vtop)
), q AS (
  SELECT query_id, term, count(*) AS qtf
  FROM (SELECT query_id, unnest(regexp_extract_all(lower(query_text), '[\p{L}\p{M}\p{Nd}]+')) AS term
        FROM missing) t
  GROUP BY query_id, term
), s AS (
  SELECT q.query_id, st.id, st.field,
         sum(q.qtf * ln(1 + (st.n_docs - st.df + 0.5) / (st.df + 0.5)) * st.tf * 2.2
             / (st.tf + 1.2 * (0.25 + 0.75 * st.dl / st.avgdl))) AS s
  FROM q JOIN video_stats st ON st.term = q.term
  GROUP BY q.query_id, st.id, st.field
), tsc AS (
  SELECT query_id, id, max(CASE WHEN field = 'topic' THEN 2 * s ELSE s END) AS score FROM s GROUP BY query_id, id
)
SELECT * FROM vtop
UNION ALL
SELECT query_id, id, score, CAST(rk AS INTEGER) AS rank, 'text' AS source FROM (
  SELECT *, row_number() OVER (PARTITION BY query_id ORDER BY round(score, 6) DESC, id) AS rk FROM tsc) t
WHERE rk <= 10
