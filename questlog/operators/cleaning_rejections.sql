-- uses: previous_event_type, registered_events
WITH flat AS (
    SELECT ingest_seq, event_type, event_timestamp, event_data.user_id AS user_id,
           event_data.device_os AS device_os, event_data.transaction_amount AS amount,
           event_data.transaction_currency AS currency,
           DATE '1970-01-01' + CAST(floor(event_timestamp / 86400) AS INTEGER) AS date
    FROM game_events
), complete AS (
    SELECT * FROM flat WHERE user_id IS NOT NULL AND event_type IS NOT NULL AND event_timestamp IS NOT NULL
), ranked AS (
    SELECT *, row_number() OVER (PARTITION BY event_type, event_timestamp, user_id ORDER BY ingest_seq) AS copy
    FROM complete
), checked AS (
    SELECT *,
        CASE WHEN event_type = 'registration' AND NOT coalesce(device_os IN ('Web', 'iOS', 'Android'), false) THEN 'bad_device_os'
             WHEN event_type = 'transaction' AND NOT coalesce(
                  amount IN (0.99::DOUBLE, 1.99::DOUBLE, 2.99::DOUBLE, 4.99::DOUBLE, 9.99::DOUBLE)
                  AND currency IN ('EUR', 'USD'), false) THEN 'bad_transaction' END AS value_rule
    FROM ranked WHERE copy = 1
), valid AS (
    SELECT * FROM checked WHERE value_rule IS NULL
), first_reg AS (
    SELECT user_id, ingest_seq AS reg_seq, date AS reg_date FROM valid WHERE event_type = 'registration'
    QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY date, ingest_seq) = 1
), reg_checked AS (
    SELECT v.ingest_seq, v.user_id, v.event_type,
        CASE WHEN v.event_type = 'registration' AND v.ingest_seq <> r.reg_seq THEN 'extra_registration'
             WHEN v.date < r.reg_date THEN 'before_registration' END AS rule
    FROM valid v LEFT JOIN first_reg r USING (user_id)
), seq_checked AS (
    SELECT p.ingest_seq, p.user_id, p.event_type, e.reg_country,
        CASE WHEN p.event_type <> 'transaction' AND coalesce(p.event_type = p.prev_type, false) THEN 'repeated_type'
             WHEN p.event_type = 'transaction' AND NOT coalesce(p.prev_boundary = 'login', false) THEN 'out_of_session'
             WHEN p.event_type = 'logout' AND coalesce(p.prev_type = 'registration', false) THEN 'orphan_logout' END AS rule
    FROM previous_event_type p JOIN registered_events e USING (ingest_seq)
)
SELECT ingest_seq, event_data.user_id AS user_id, event_type, 'incomplete' AS rule FROM game_events
WHERE event_data.user_id IS NULL OR event_type IS NULL OR event_timestamp IS NULL
UNION ALL
SELECT ingest_seq, user_id, event_type, 'duplicate' FROM ranked WHERE copy > 1
UNION ALL
SELECT ingest_seq, user_id, event_type, value_rule FROM checked WHERE value_rule IS NOT NULL
UNION ALL
SELECT ingest_seq, user_id, event_type, rule FROM reg_checked WHERE rule IS NOT NULL
UNION ALL
SELECT ingest_seq, user_id, event_type, coalesce(rule, 'bad_country') FROM seq_checked
WHERE rule IS NOT NULL OR NOT coalesce(length(reg_country) = 2, false)
