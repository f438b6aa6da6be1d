SELECT id, coalesce(snippet.title, '') AS name, coalesce(snippet.defaultLanguage, '') AS language,
       coalesce(snippet.description, '') AS description,
       coalesce(TRY_CAST(nullif(statistics.subscriberCount, '') AS BIGINT), 0) AS subscriber_count,
       coalesce(snippet.thumbnails.high.url, '') AS banner, coalesce(snippet.customUrl, '') AS custom_url,
       coalesce(snippet.customUrl, '') AS handle
FROM channel_api
WHERE regexp_full_match(coalesce(statistics.subscriberCount, ''), '[0-9]*')
