-- needs: comment_term_stats
SELECT id, term, tf, dl, df, n_docs, avgdl FROM comment_stats
