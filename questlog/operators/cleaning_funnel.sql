-- uses: cleaning_rejections
WITH stages(seq, stage) AS (
    VALUES (1, 'input'), (2, 'complete'), (3, 'dedup'), (4, 'valid_values'), (5, 'first_registration'),
           (6, 'after_registration'), (7, 'repeats'), (8, 'in_session'), (9, 'orphan_logouts'), (10, 'country')
), ends(rule, ends_stage) AS (
    VALUES ('incomplete', 2), ('duplicate', 3), ('bad_device_os', 4), ('bad_transaction', 4),
           ('extra_registration', 5), ('before_registration', 6), ('repeated_type', 7),
           ('out_of_session', 8), ('orphan_logout', 9), ('bad_country', 10)
)
SELECT s.seq::INTEGER AS seq, s.stage,
       CAST((SELECT count(*) FROM game_events)
            - (SELECT count(*) FROM cleaning_rejections r JOIN ends e USING (rule) WHERE e.ends_stage <= s.seq) AS BIGINT) AS rows
FROM stages s
