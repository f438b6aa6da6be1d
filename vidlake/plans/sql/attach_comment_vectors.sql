-- needs: vector_parsing
SELECT c.id, fc.comment_embedding FROM ld_comments c LEFT JOIN first_comment_vectors fc ON fc.id = c.id
