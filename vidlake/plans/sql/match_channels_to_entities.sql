-- needs: graph_tables
, texts AS (
  SELECT id, 'name' AS how, name AS text FROM ld_channels UNION ALL SELECT id, 'handle', category_link FROM ld_channels
),
own AS (SELECT id, how, regexp_replace(lower(strip_accents(text)), '[^\p{L}\p{Nd}]', '', 'g') AS key FROM texts),
entity_texts AS (
  SELECT s AS entity, CASE WHEN p = 'http://www.w3.org/2000/01/rdf-schema#label' THEN 'name' ELSE 'handle' END AS how,
         regexp_replace(lower(strip_accents(o)), '[^\p{L}\p{Nd}]', '', 'g') AS key
  FROM g_ext
  WHERE starts_with(s, 'http://kb.example.org/entity/') AND NOT o_is_iri
    AND p IN ('http://www.w3.org/2000/01/rdf-schema#label', 'http://kb.example.org/prop/direct/P2002')
),
found AS (
  SELECT o.id, e.entity, o.how FROM own o JOIN entity_texts e ON e.how = o.how AND e.key = o.key WHERE o.key <> ''
  UNION ALL
  SELECT replace(channel, 'http://data.example.org/yt/channel_', ''), entity, 'declared' FROM links WHERE entity IN (SELECT s FROM g_ext)
),
pairs AS (
  SELECT id, entity, bool_or(how = 'name') AS by_name, bool_or(how = 'handle') AS by_handle, bool_or(how = 'declared') AS declared
  FROM found GROUP BY id, entity
)
SELECT id, entity, by_name, by_handle, declared,
       CAST(count_if(by_name OR by_handle) OVER (PARTITION BY id) AS BIGINT) AS entities,
       CAST(count_if(by_name OR by_handle) OVER (PARTITION BY entity) AS BIGINT) AS channels
FROM pairs
