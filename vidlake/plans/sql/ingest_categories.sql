SELECT id, title, assignable, channel_id FROM ld_categories
