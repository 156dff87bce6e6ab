-- uses: parse_event_log_lines
-- The stored event log followed by the usable delivered lines (offsets continue the log).
SELECT ingest_seq, received_at, event_type, event_timestamp, event_data FROM game_events
UNION ALL
SELECT record_offset, received_at, event_type, event_timestamp,
       struct_pack(user_id := user_id, country := country, name := name, device_os := device_os,
                   marketing_campaign := marketing_campaign, transaction_amount := transaction_amount,
                   transaction_currency := transaction_currency)
FROM parse_event_log_lines
