-- needs: graph_tables
, wd AS (SELECT s AS entity, label AS wd FROM en_label),
  cit AS (SELECT z.s AS entity, lb.label AS cit FROM citizenship z JOIN en_label lb ON lb.s = z.country),
  pres AS (
  SELECT c.entity, pl.label AS pl, pcl.label AS pc
  FROM creators c JOIN en_label pl ON pl.s = c.person
  LEFT JOIN (SELECT z.s AS person, lb.label FROM citizenship z JOIN en_label lb ON lb.s = z.country) pcl
    ON pcl.person = c.person
)
SELECT DISTINCT l.channel, l.channel_name, coalesce(p.pl, w.wd) AS person, coalesce(p.pc, c.cit) AS nationality
FROM links l LEFT JOIN wd w ON w.entity = l.entity LEFT JOIN cit c ON c.entity = l.entity
LEFT JOIN pres p ON p.entity = l.entity
WHERE l.channel_name IS NOT NULL
