-- uses: combined_event_log as game_events, cleaning_funnel
SELECT * FROM cleaning_funnel
