-- Rated reviews and mean score per app and reported app version.
WITH records AS (
    SELECT f.ingest_id, f.app_id, a.bank, f.content, f.score, f.thumbs_up, f.app_version,
           f.posted_at, f.reply_content, f.replied_at
    FROM review_feed f JOIN bank_apps a ON f.app_id = a.app_id
    QUALIFY row_number() OVER (PARTITION BY f.app_id, f.review_key
                               ORDER BY f.posted_at DESC NULLS LAST, f.ingest_id DESC) = 1)
SELECT app_id, app_version, count(*)::BIGINT AS reviews, avg(score)::DOUBLE AS avg_score
FROM records WHERE app_version IS NOT NULL AND score IS NOT NULL
GROUP BY app_id, app_version
