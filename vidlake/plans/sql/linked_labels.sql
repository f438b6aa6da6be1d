-- needs: graph_tables
SELECT DISTINCT l.channel, l.channel_name, l.entity, lb.label, d.o AS description
FROM links_any l JOIN en_label lb ON lb.s = l.entity
JOIN g_ext d ON d.s = l.entity AND d.p = 'http://schema.org/description' AND lower(d.lang) = 'en'
