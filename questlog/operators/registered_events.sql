-- Complete, deduplicated, validated events after the registration rules (stages 0 to 4), each
-- with the player's kept registration.
WITH flat AS (
    SELECT ingest_seq, received_at, event_type, event_timestamp,
           event_data.user_id AS user_id, event_data.country AS country,
           event_data.name AS name, event_data.device_os AS device_os,
           event_data.marketing_campaign AS marketing_campaign,
           event_data.transaction_amount AS transaction_amount,
           event_data.transaction_currency AS transaction_currency
    FROM game_events
), complete AS (
    SELECT *, DATE '1970-01-01' + CAST(floor(event_timestamp / 86400) AS INTEGER) AS date
    FROM flat
    WHERE user_id IS NOT NULL AND event_type IS NOT NULL AND event_timestamp IS NOT NULL
), deduped AS (
    SELECT * FROM complete
    QUALIFY row_number() OVER (PARTITION BY event_type, event_timestamp, user_id ORDER BY ingest_seq) = 1
), valid AS (
    SELECT * FROM deduped
    WHERE (event_type <> 'registration' OR coalesce(device_os IN ('Web', 'iOS', 'Android'), false))
      AND (event_type <> 'transaction' OR coalesce(
            transaction_amount IN (0.99::DOUBLE, 1.99::DOUBLE, 2.99::DOUBLE, 4.99::DOUBLE, 9.99::DOUBLE)
            AND transaction_currency IN ('EUR', 'USD'), false))
), first_reg AS (
    SELECT user_id, ingest_seq AS reg_seq, date AS reg_date, country AS reg_country, name AS reg_name
    FROM valid WHERE event_type = 'registration'
    QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY date, ingest_seq) = 1
)
SELECT v.*, r.reg_seq, r.reg_date, r.reg_country, r.reg_name
FROM valid v LEFT JOIN first_reg r USING (user_id)
WHERE (v.event_type <> 'registration' OR v.ingest_seq = r.reg_seq)
  AND (r.reg_date IS NULL OR v.date >= r.reg_date)
