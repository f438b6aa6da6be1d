-- definitions
-- needs: vector_parsing
req_vec AS (
  SELECT *,
         CASE WHEN regexp_full_match(query_embedding, '\s*\[[^\[\]]*\]\s*')
                   AND list_count(try_cast(query_embedding AS FLOAT[])) = 384
                   AND len(try_cast(query_embedding AS FLOAT[])) = 384
                   AND (list_max(try_cast(query_embedding AS FLOAT[])) > 0
                        OR list_min(try_cast(query_embedding AS FLOAT[])) < 0)
              THEN CAST(try_cast(query_embedding AS FLOAT[]) AS DOUBLE[]) END AS qv
  FROM search_requests
)
