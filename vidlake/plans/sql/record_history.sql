, fetches AS (
  SELECT 'channel' AS entity, id, fetched_at, name AS label, subscriber_count AS amount FROM ch_rows WHERE reason IS NULL
  UNION ALL
  SELECT 'video', id, fetched_at, title,
         CASE WHEN regexp_full_match(views_raw, '\s*[+-]?\d+\s*') THEN try_cast(views_raw AS BIGINT) ELSE 0 END
  FROM v_rows WHERE reason IS NULL
),
per_time AS (
  SELECT * FROM fetches QUALIFY row_number() OVER (PARTITION BY entity, id, fetched_at ORDER BY amount DESC, label DESC) = 1
),
compared AS (
  SELECT *, lag(label) OVER w AS old_label, lag(amount) OVER w AS old_amount, row_number() OVER w AS number
  FROM per_time WINDOW w AS (PARTITION BY entity, id ORDER BY fetched_at)
),
changed AS (SELECT * FROM compared WHERE number = 1 OR label <> old_label OR amount <> old_amount)
SELECT entity, id, CAST(row_number() OVER w AS INTEGER) AS version, label, amount, fetched_at AS valid_from,
       lead(fetched_at) OVER w AS valid_to, amount - lag(amount) OVER w AS gained
FROM changed WINDOW w AS (PARTITION BY entity, id ORDER BY fetched_at)
