-- needs: video_term_stats
SELECT field, id, term, tf, dl, df, n_docs, avgdl FROM video_stats
