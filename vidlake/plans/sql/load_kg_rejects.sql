-- needs: graph_tables
SELECT graph, line_no, line FROM kg_all
WHERE NOT regexp_full_match(line, '<([^<>\s]*)>[ \t]+<([^<>\s]*)>[ \t]+(?:<([^<>\s]*)>|"((?:[^"\\]|\\.)*)"(?:@([A-Za-z]+(?:-[A-Za-z0-9]+)*)|\^\^<([^<>\s]*)>)?)[ \t]*\.[ \t]*')
