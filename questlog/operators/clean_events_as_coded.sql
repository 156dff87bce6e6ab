-- uses: registered_events
WITH prev AS (
    SELECT *,
        lag(event_type) OVER (ORDER BY user_id, event_timestamp, ingest_seq) AS prev_type
    FROM registered_events
), kept AS (
    SELECT * FROM prev
    WHERE NOT (event_type <> 'transaction' AND coalesce(event_type = prev_type, false))
      AND NOT (event_type = 'logout' AND coalesce(prev_type = 'registration', false))
), profile AS (
    SELECT user_id, country AS reg_country2 FROM kept WHERE event_type = 'registration'
)
SELECT ingest_seq, user_id, event_type, event_timestamp, date, reg_country AS country,
       reg_name AS name, device_os, marketing_campaign, transaction_amount, transaction_currency
FROM kept JOIN profile USING (user_id)
WHERE coalesce(length(reg_country2) = 2, false)
