-- definitions
bt_raw AS (
  SELECT 'channel' AS graph, 'http://data.example.org/yt/channel_' || id AS s, p, o, o_is_iri, datatype FROM (
    SELECT id, unnest([
      {'p': 'http://www.w3.org/1999/02/22-rdf-syntax-ns#type', 'o': 'http://kb.example.org/entity/Q17558136', 'o_is_iri': true, 'datatype': NULL::VARCHAR},
      {'p': 'http://schema.org/name', 'o': name, 'o_is_iri': false, 'datatype': NULL::VARCHAR},
      {'p': 'http://kb.example.org/prop/direct/P2397', 'o': id, 'o_is_iri': false, 'datatype': NULL::VARCHAR},
      {'p': 'http://kb.example.org/prop/direct/P3744', 'o': CAST(subscriber_count AS VARCHAR), 'o_is_iri': false, 'datatype': 'http://www.w3.org/2001/XMLSchema#integer'},
      {'p': 'http://kb.example.org/prop/direct/P407', 'o': language, 'o_is_iri': false, 'datatype': NULL::VARCHAR},
      {'p': 'http://kb.example.org/prop/direct/P910', 'o': category_link, 'o_is_iri': false, 'datatype': NULL::VARCHAR}
    ], recursive := true) FROM ld_channels) t
  UNION ALL
  SELECT 'category', 'http://data.example.org/yt/category_' || id, p, o, o_is_iri, datatype FROM (
    SELECT id, unnest([
      {'p': 'http://www.w3.org/1999/02/22-rdf-syntax-ns#type', 'o': 'http://kb.example.org/entity/Q6421128', 'o_is_iri': true, 'datatype': NULL::VARCHAR},
      {'p': 'http://kb.example.org/prop/direct/P1476', 'o': title, 'o_is_iri': false, 'datatype': NULL::VARCHAR}
    ], recursive := true) FROM ld_categories) t
  UNION ALL
  SELECT 'video', 'http://data.example.org/yt/video_' || id, p, o, o_is_iri, datatype FROM (
    SELECT id, unnest([
      {'p': 'http://www.w3.org/1999/02/22-rdf-syntax-ns#type', 'o': 'http://kb.example.org/entity/Q63412991', 'o_is_iri': true, 'datatype': NULL::VARCHAR},
      {'p': 'http://kb.example.org/prop/direct/P1476', 'o': title_raw, 'o_is_iri': false, 'datatype': NULL::VARCHAR},
      {'p': 'http://kb.example.org/prop/direct/P123', 'o': CASE WHEN id_channel <> '' THEN 'http://data.example.org/yt/channel_' || id_channel END, 'o_is_iri': true, 'datatype': NULL::VARCHAR},
      {'p': 'http://kb.example.org/prop/direct/P910', 'o': CASE WHEN id_category <> '' THEN 'http://data.example.org/yt/category_' || id_category END, 'o_is_iri': true, 'datatype': NULL::VARCHAR},
      {'p': 'http://kb.example.org/prop/direct/P5436', 'o': CAST(view_count AS VARCHAR), 'o_is_iri': false, 'datatype': 'http://www.w3.org/2001/XMLSchema#integer'},
      {'p': 'http://kb.example.org/prop/direct/P10649', 'o': CAST(like_count AS VARCHAR), 'o_is_iri': false, 'datatype': 'http://www.w3.org/2001/XMLSchema#integer'},
      {'p': 'http://kb.example.org/prop/direct/P10651', 'o': CAST(comment_count AS VARCHAR), 'o_is_iri': false, 'datatype': 'http://www.w3.org/2001/XMLSchema#integer'}
    ], recursive := true) FROM ld_videos) t
  UNION ALL
  SELECT 'comment', 'http://data.example.org/yt/comment_' || id, p, o, o_is_iri, datatype FROM (
    SELECT id, unnest([
      {'p': 'http://www.w3.org/1999/02/22-rdf-syntax-ns#type', 'o': 'http://kb.example.org/entity/Q25345994', 'o_is_iri': true, 'datatype': NULL::VARCHAR},
      {'p': 'http://kb.example.org/prop/direct/P577', 'o': strftime(published_at, '%Y-%m-%d'), 'o_is_iri': false, 'datatype': 'http://www.w3.org/2001/XMLSchema#date'},
      {'p': 'http://kb.example.org/prop/direct/P10649', 'o': CAST(like_count AS VARCHAR), 'o_is_iri': false, 'datatype': 'http://www.w3.org/2001/XMLSchema#integer'},
      {'p': 'http://kb.example.org/prop/direct/P1433', 'o': CASE WHEN id_video <> '' THEN 'http://data.example.org/yt/video_' || id_video END, 'o_is_iri': true, 'datatype': NULL::VARCHAR},
      {'p': 'http://kb.example.org/prop/direct/P1476', 'o': text, 'o_is_iri': false, 'datatype': NULL::VARCHAR}
    ], recursive := true) FROM ld_comments) t
),
built_triples AS (
  SELECT DISTINCT graph, s, p, o, o_is_iri, datatype, NULL::VARCHAR AS lang FROM bt_raw WHERE o IS NOT NULL AND o <> ''
),
kg_all AS (
  SELECT graph, line_no, line FROM kg_lines UNION ALL SELECT graph, line_no, line FROM kg_ref_lines
),
kg_ok AS (
  SELECT graph, line FROM kg_all
  WHERE regexp_full_match(line, '<([^<>\s]*)>[ \t]+<([^<>\s]*)>[ \t]+(?:<([^<>\s]*)>|"((?:[^"\\]|\\.)*)"(?:@([A-Za-z]+(?:-[A-Za-z0-9]+)*)|\^\^<([^<>\s]*)>)?)[ \t]*\.[ \t]*')
),
kg_triples AS (
  SELECT DISTINCT graph,
         regexp_extract(line, '^<([^<>\s]*)>', 1) AS s,
         regexp_extract(line, '^<[^<>\s]*>[ \t]+<([^<>\s]*)>', 1) AS p,
         CASE WHEN regexp_matches(line, '^<[^<>\s]*>[ \t]+<[^<>\s]*>[ \t]+<')
              THEN regexp_extract(line, '^<[^<>\s]*>[ \t]+<[^<>\s]*>[ \t]+<([^<>\s]*)>', 1)
              ELSE replace(replace(replace(replace(replace(replace(
                     regexp_extract(line, '^<[^<>\s]*>[ \t]+<[^<>\s]*>[ \t]+"((?:[^"\\]|\\.)*)"', 1),
                     '\\', chr(1)), '\"', '"'), '\n', chr(10)), '\r', chr(13)), '\t', chr(9)), chr(1), '\') END AS o,
         regexp_matches(line, '^<[^<>\s]*>[ \t]+<[^<>\s]*>[ \t]+<') AS o_is_iri,
         nullif(regexp_extract(line, '"\^\^<([^<>\s]*)>[ \t]*\.[ \t]*$', 1), '') AS datatype,
         nullif(regexp_extract(line, '"@([A-Za-z]+(?:-[A-Za-z0-9]+)*)[ \t]*\.[ \t]*$', 1), '') AS lang
  FROM kg_ok
),
g_local AS (
  SELECT * FROM built_triples UNION SELECT * FROM kg_triples WHERE graph = 'channel'
),
g_ext AS (SELECT * FROM kg_triples WHERE graph = 'external'),
en_label AS (
  SELECT DISTINCT s, o AS label FROM g_ext
  WHERE p = 'http://www.w3.org/2000/01/rdf-schema#label' AND lower(lang) = 'en'
),
typed_channels AS (
  SELECT DISTINCT s AS channel FROM g_local
  WHERE p = 'http://www.w3.org/1999/02/22-rdf-syntax-ns#type' AND o = 'http://kb.example.org/entity/Q17558136'
),
links_any AS (
  SELECT DISTINCT l.s AS channel, n.o AS channel_name, l.o AS entity
  FROM g_local l JOIN typed_channels t ON t.channel = l.s
  LEFT JOIN (SELECT DISTINCT s, o FROM g_local WHERE p = 'http://schema.org/name') n ON n.s = l.s
  WHERE l.p = 'http://www.w3.org/2002/07/owl#sameAs'
),
links AS (SELECT * FROM links_any WHERE starts_with(entity, 'http://kb.example.org/entity/')),
g_videos AS (
  SELECT DISTINCT s AS video FROM built_triples
  WHERE p = 'http://www.w3.org/1999/02/22-rdf-syntax-ns#type' AND o = 'http://kb.example.org/entity/Q63412991'
),
creators AS (
  SELECT DISTINCT s AS entity, o AS person FROM g_ext
  WHERE p IN ('http://kb.example.org/prop/direct/P170', 'http://kb.example.org/prop/direct/P175',
              'http://kb.example.org/prop/direct/P371')
),
citizenship AS (SELECT DISTINCT s, o AS country FROM g_ext WHERE p = 'http://kb.example.org/prop/direct/P27'),
places AS (
  SELECT DISTINCT s, o AS country FROM g_ext
  WHERE p IN ('http://kb.example.org/prop/direct/P17', 'http://kb.example.org/prop/direct/P495',
              'http://kb.example.org/prop/direct/P159')
),
own_country AS (
  SELECT s AS entity, country FROM citizenship
  UNION SELECT s, country FROM places WHERE s NOT IN (SELECT s FROM citizenship)
),
needs_own AS (
  SELECT DISTINCT entity FROM links
  WHERE entity NOT IN (SELECT entity FROM creators)
     OR entity IN (SELECT entity FROM creators WHERE person NOT IN (SELECT s FROM citizenship))
),
final_country AS (
  SELECT c.entity, z.country FROM creators c JOIN citizenship z ON z.s = c.person
  UNION SELECT o.entity, o.country FROM own_country o JOIN needs_own n ON n.entity = o.entity
),
groups AS (
  SELECT * FROM (VALUES ('http://kb.example.org/entity/Q9100001', 'Europe'),
                        ('http://kb.example.org/entity/Q9100002', 'America'),
                        ('http://kb.example.org/entity/Q9100003', 'America')) v(continent, continent_group)
),
channel_group AS (
  SELECT DISTINCT l.channel, g.continent_group
  FROM (SELECT DISTINCT channel, entity FROM links) l JOIN final_country f ON f.entity = l.entity
  JOIN (SELECT DISTINCT s, o FROM g_ext WHERE p = 'http://kb.example.org/prop/direct/P30') c ON c.s = f.country
  JOIN groups g ON g.continent = c.o
),
tv_videos AS (
  SELECT v.video, ch.o AS channel, ca.o AS category, TRY_CAST(vw.o AS BIGINT) AS views
  FROM g_videos v
  JOIN built_triples ch ON ch.s = v.video AND ch.p = 'http://kb.example.org/prop/direct/P123'
  JOIN built_triples ca ON ca.s = v.video AND ca.p = 'http://kb.example.org/prop/direct/P910'
  JOIN built_triples vw ON vw.s = v.video AND vw.p = 'http://kb.example.org/prop/direct/P5436'
),
top_per_channel_category AS (
  SELECT DISTINCT t.channel, t.category, t.video, ti.o AS title, cn.o AS category_name, chn.o AS channel_name,
         t.views
  FROM tv_videos t
  JOIN (SELECT channel, category, max(views) AS mv FROM tv_videos GROUP BY channel, category) m
    ON m.channel = t.channel AND m.category = t.category AND t.views = m.mv
  JOIN built_triples ti ON ti.s = t.video AND ti.p = 'http://kb.example.org/prop/direct/P1476'
  JOIN built_triples cn ON cn.s = t.category AND cn.p = 'http://kb.example.org/prop/direct/P1476'
  JOIN built_triples chn ON chn.s = t.channel AND chn.p = 'http://schema.org/name'
)
