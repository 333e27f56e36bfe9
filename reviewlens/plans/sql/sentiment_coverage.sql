-- Share of hand-off rows with a sentiment label other than FAILED.
WITH c AS (
    SELECT count(*) AS total,
           count(*) FILTER (WHERE sentiment_label IS NOT NULL AND sentiment_label <> 'FAILED')
               AS scored
    FROM review_handoff)
SELECT total::BIGINT AS total, scored::BIGINT AS scored,
       CASE WHEN total = 0 THEN NULL ELSE scored::DOUBLE / total::DOUBLE END AS coverage,
       total > 0 AND scored::DOUBLE / total::DOUBLE >= 0.90 AS target_met
FROM c
