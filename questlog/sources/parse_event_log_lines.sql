-- uses: parsed_log_lines
SELECT record_offset, log_file, received_at, event_type, event_timestamp, user_id, country, name,
       device_os, marketing_campaign, transaction_amount, transaction_currency
FROM parsed_log_lines WHERE reason IS NULL
