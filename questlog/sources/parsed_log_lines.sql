-- Every raw line with its fields read by name and the reason it is unusable (null if usable).
WITH v AS (
    SELECT record_offset, log_file, received_at, line,
           CASE WHEN json_valid(line) THEN line END AS valid_doc
    FROM event_log_lines
), t AS (
    SELECT record_offset, log_file, received_at, line,
           length(line) = 0 AS is_empty,
           coalesce(json_type(valid_doc) = 'OBJECT', false) AS is_object,
           CASE WHEN json_type(valid_doc) = 'OBJECT' THEN valid_doc END AS doc
    FROM v
), f AS (
    SELECT *,
        CASE WHEN is_object AND json_type(doc, '$.event_type') = 'VARCHAR'
             THEN json_extract_string(doc, '$.event_type') END AS event_type,
        CASE WHEN NOT is_object THEN NULL
             WHEN json_type(doc, '$.event_timestamp') IN ('BIGINT', 'UBIGINT')
             THEN TRY_CAST(json_extract(doc, '$.event_timestamp') AS BIGINT)
             WHEN json_type(doc, '$.event_timestamp') = 'VARCHAR'
             THEN TRY_CAST(json_extract_string(doc, '$.event_timestamp') AS BIGINT) END AS event_timestamp,
        CASE WHEN is_object AND json_type(doc, '$.event_data.user_id') = 'VARCHAR'
             THEN json_extract_string(doc, '$.event_data.user_id') END AS user_id,
        CASE WHEN is_object AND json_type(doc, '$.event_data.country') = 'VARCHAR'
             THEN json_extract_string(doc, '$.event_data.country') END AS country,
        CASE WHEN is_object AND json_type(doc, '$.event_data.name') = 'VARCHAR'
             THEN json_extract_string(doc, '$.event_data.name') END AS name,
        CASE WHEN is_object AND json_type(doc, '$.event_data.device_os') = 'VARCHAR'
             THEN json_extract_string(doc, '$.event_data.device_os') END AS device_os,
        CASE WHEN is_object AND json_type(doc, '$.event_data.marketing_campaign') = 'VARCHAR'
             THEN json_extract_string(doc, '$.event_data.marketing_campaign') END AS marketing_campaign,
        CASE WHEN NOT is_object THEN NULL
             WHEN json_type(doc, '$.event_data.transaction_amount') IN ('BIGINT', 'UBIGINT', 'DOUBLE')
             THEN TRY_CAST(json_extract(doc, '$.event_data.transaction_amount') AS DOUBLE)
             WHEN json_type(doc, '$.event_data.transaction_amount') = 'VARCHAR'
             THEN TRY_CAST(json_extract_string(doc, '$.event_data.transaction_amount') AS DOUBLE) END AS transaction_amount,
        CASE WHEN is_object AND json_type(doc, '$.event_data.transaction_currency') = 'VARCHAR'
             THEN json_extract_string(doc, '$.event_data.transaction_currency') END AS transaction_currency
    FROM t
)
SELECT record_offset, log_file, received_at, line, event_type, event_timestamp, user_id, country, name,
       device_os, marketing_campaign, transaction_amount, transaction_currency,
    CASE WHEN is_empty THEN 'empty' WHEN NOT is_object THEN 'not_json'
         WHEN user_id IS NULL THEN 'missing_user_id' WHEN event_type IS NULL THEN 'missing_event_type'
         WHEN event_timestamp IS NULL THEN 'missing_event_timestamp' END AS reason
FROM f
