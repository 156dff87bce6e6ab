-- uses: cleaning_rejections, first_registration
WITH stages(seq, stage) AS (
    VALUES (1, 'input'), (2, 'complete'), (3, 'dedup'), (4, 'valid_values'), (5, 'first_registration'),
           (6, 'after_registration'), (7, 'repeats'), (8, 'in_session'), (9, 'orphan_logouts'), (10, 'country')
), ends(rule, ends_stage) AS (
    VALUES ('incomplete', 2), ('duplicate', 3), ('bad_device_os', 4), ('bad_transaction', 4),
           ('extra_registration', 5), ('before_registration', 6), ('repeated_type', 7),
           ('out_of_session', 8), ('orphan_logout', 9), ('bad_country', 10)
), placed AS (
    SELECT r.country, coalesce(e.ends_stage, 99) AS ends_stage
    FROM game_events g
    LEFT JOIN first_registration r ON r.user_id = g.event_data.user_id
    LEFT JOIN cleaning_rejections c ON c.ingest_seq = g.ingest_seq
    LEFT JOIN ends e ON e.rule = c.rule
)
SELECT p.country, s.seq::INTEGER AS seq, s.stage, CAST(count(*) FILTER (WHERE p.ends_stage > s.seq) AS BIGINT) AS rows
FROM placed p CROSS JOIN stages s GROUP BY p.country, s.seq, s.stage
