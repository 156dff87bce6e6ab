-- uses: cleaning_funnel, combined_cleaning_funnel, combined_event_log
SELECT 1 AS version, seq, stage, rows, (SELECT max(ingest_seq) FROM game_events) AS last_ingest_seq
FROM cleaning_funnel
UNION ALL
SELECT 2, seq, stage, rows, (SELECT max(ingest_seq) FROM combined_event_log) FROM combined_cleaning_funnel
