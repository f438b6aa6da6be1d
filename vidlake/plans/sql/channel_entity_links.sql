-- needs: graph_tables
SELECT channel, channel_name, entity FROM links
