-- The newest 500 in-locale records of each registered app, replays counted once.
WITH records AS (
    SELECT DISTINCT f.app_id, f.ingest_id, f.content, f.score, f.posted_at
    FROM review_feed f JOIN bank_apps a ON f.app_id = a.app_id
    WHERE f.lang = 'en' AND f.country = 'et'),
ranked AS (
    SELECT *, row_number() OVER (PARTITION BY app_id
                                 ORDER BY posted_at DESC NULLS LAST, ingest_id ASC) AS rank
    FROM records)
SELECT app_id, rank::INT AS rank, ingest_id, content, score, posted_at
FROM ranked WHERE rank <= 500
