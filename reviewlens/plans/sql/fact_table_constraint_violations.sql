-- Stored facts breaking the warehouse's keys and checks, one row per rule.
WITH f AS (
    SELECT f.*, count(*) OVER (PARTITION BY review_id) AS id_rows,
           f.bank_id IN (SELECT bank_id FROM bank_directory) AS known
    FROM review_facts f),
broken AS (
    SELECT review_id, 'duplicate_review_id' AS rule FROM f WHERE review_id IS NOT NULL AND id_rows > 1
    UNION ALL SELECT review_id, 'null_review_id' FROM f WHERE review_id IS NULL
    UNION ALL SELECT review_id, 'missing_bank' FROM f WHERE bank_id IS NULL OR NOT known
    UNION ALL SELECT review_id, 'null_rating' FROM f WHERE rating IS NULL
    UNION ALL SELECT review_id, 'label_too_long' FROM f WHERE length(sentiment_label) > 50
    UNION ALL SELECT review_id, 'score_out_of_range' FROM f WHERE abs(sentiment_score) >= 10
    UNION ALL SELECT review_id, 'null_source' FROM f WHERE source IS NULL)
SELECT review_id, rule FROM broken
