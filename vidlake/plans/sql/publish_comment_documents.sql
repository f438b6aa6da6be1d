-- needs: vector_parsing
SELECT * FROM comment_docs
