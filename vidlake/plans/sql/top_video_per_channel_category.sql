-- needs: graph_tables
SELECT * FROM top_per_channel_category
