-- uses: registered_events
WITH prev AS (
    SELECT *,
        lag(event_type) OVER (PARTITION BY user_id ORDER BY event_timestamp, ingest_seq) AS prev_type,
        last_value(CASE WHEN event_type IN ('login', 'logout', 'registration') THEN event_type END IGNORE NULLS)
            OVER (PARTITION BY user_id ORDER BY event_timestamp, ingest_seq
                  ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prev_boundary
    FROM registered_events
)
SELECT ingest_seq, user_id, event_type, event_timestamp, date, reg_country AS country,
       reg_name AS name, device_os, marketing_campaign, transaction_amount, transaction_currency
FROM prev
WHERE NOT (event_type <> 'transaction' AND coalesce(event_type = prev_type, false))
  AND NOT (event_type = 'transaction' AND NOT coalesce(prev_boundary = 'login', false))
  AND NOT (event_type = 'logout' AND coalesce(prev_type = 'registration', false))
  AND coalesce(length(reg_country) = 2, false)
