-- needs: graph_tables
SELECT graph, s, p, o, o_is_iri, datatype, lang FROM built_triples
