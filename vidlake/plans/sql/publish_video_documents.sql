-- needs: vector_parsing
SELECT * FROM video_docs
