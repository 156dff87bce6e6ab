-- uses: clean_events, players
WITH f AS (SELECT user_id, min(event_timestamp) AS ts FROM clean_events WHERE event_type = 'transaction' GROUP BY user_id)
SELECT f.user_id, p.reg_date, f.ts AS first_purchase_ts,
       DATE '1970-01-01' + CAST(floor(f.ts / 86400) AS INTEGER) AS first_purchase_date,
       CAST(datediff('day', p.reg_date, DATE '1970-01-01' + CAST(floor(f.ts / 86400) AS INTEGER)) AS INTEGER) AS days_to_first_purchase
FROM f JOIN players p USING (user_id)
