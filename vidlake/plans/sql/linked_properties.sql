-- needs: graph_tables
SELECT DISTINCT l.s AS channel, l.o AS entity, x.p AS predicate
FROM kg_triples l JOIN g_ext x ON x.s = l.o
WHERE l.graph = 'channel' AND l.p = 'http://www.w3.org/2002/07/owl#sameAs'
