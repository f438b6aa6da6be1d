SELECT id, topic FROM ld_topics
