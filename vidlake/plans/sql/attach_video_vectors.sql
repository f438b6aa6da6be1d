-- needs: vector_parsing
SELECT v.id, fv.title_embedding, fv.description_embedding, fv.topic_embedding
FROM ld_videos v LEFT JOIN first_video_vectors fv ON fv.id = v.id
