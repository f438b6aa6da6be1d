-- needs: graph_tables
, holders AS (
  SELECT channel, channel_name, entity AS holder FROM links
  UNION SELECT l.channel, l.channel_name, c.person FROM links l JOIN creators c ON c.entity = l.entity
)
SELECT DISTINCT h.channel, h.channel_name, pl.label AS person, ul.label AS university
FROM holders h JOIN g_ext u ON u.s = h.holder AND u.p = 'http://kb.example.org/prop/direct/P69'
JOIN en_label ul ON ul.s = u.o
LEFT JOIN en_label pl ON pl.s = h.holder
