-- Per bank code, the five non-blank reviews with the most helpful votes.
WITH records AS (
    SELECT f.ingest_id, f.app_id, a.bank, f.content, f.score, f.thumbs_up, f.app_version,
           f.posted_at, f.reply_content, f.replied_at
    FROM review_feed f JOIN bank_apps a ON f.app_id = a.app_id
    QUALIFY row_number() OVER (PARTITION BY f.app_id, f.review_key
                               ORDER BY f.posted_at DESC NULLS LAST, f.ingest_id DESC) = 1),
ranked AS (
    SELECT *, row_number() OVER (PARTITION BY bank ORDER BY thumbs_up DESC, ingest_id) AS rank
    FROM records
    WHERE content IS NOT NULL AND NOT regexp_full_match(content, '[\t\n\x0B\f\r\x{85}\p{Z}]*'))
SELECT bank, rank::INT AS rank, ingest_id, app_id, content, score, thumbs_up
FROM ranked WHERE rank <= 5
