-- Row counts at each stage of the cleaning job.
WITH in_locale AS (SELECT * FROM review_feed WHERE lang = 'en' AND country = 'et'),
registered AS (
    SELECT l.*, a.bank FROM in_locale l JOIN bank_apps a ON l.app_id = a.app_id),
deduped AS (SELECT DISTINCT content, score, posted_at, bank FROM registered),
complete AS (
    SELECT * FROM deduped
    WHERE content IS NOT NULL AND score IS NOT NULL AND posted_at IS NOT NULL)
SELECT 1 AS step, 'landed' AS stage, (SELECT count(*) FROM review_feed)::BIGINT AS rows
UNION ALL SELECT 2, 'locale', (SELECT count(*) FROM in_locale)::BIGINT
UNION ALL SELECT 3, 'registered', (SELECT count(*) FROM registered)::BIGINT
UNION ALL SELECT 4, 'deduplicated', (SELECT count(*) FROM deduped)::BIGINT
UNION ALL SELECT 5, 'complete', (SELECT count(*) FROM complete)::BIGINT
UNION ALL SELECT 6, 'blank', (SELECT count(*) FROM complete
                             WHERE regexp_full_match(content, '[\t\n\x0B\f\r\x{85}\p{Z}]*'))::BIGINT
