-- Developer replies per bank code: share of reviews answered and mean delay in hours.
WITH records AS (
    SELECT f.ingest_id, f.app_id, a.bank, f.content, f.score, f.thumbs_up, f.app_version,
           f.posted_at, f.reply_content, f.replied_at
    FROM review_feed f JOIN bank_apps a ON f.app_id = a.app_id
    QUALIFY row_number() OVER (PARTITION BY f.app_id, f.review_key
                               ORDER BY f.posted_at DESC NULLS LAST, f.ingest_id DESC) = 1),
marked AS (
    SELECT *, reply_content IS NOT NULL AND NOT regexp_full_match(reply_content, '[\t\n\x0B\f\r\x{85}\p{Z}]*') AS replied
    FROM records)
SELECT bank, count(*)::BIGINT AS reviews, count(*) FILTER (WHERE replied)::BIGINT AS replied,
       (count(*) FILTER (WHERE replied))::DOUBLE / count(*)::DOUBLE AS reply_rate,
       avg(CASE WHEN replied AND replied_at >= posted_at
                THEN epoch(replied_at) - epoch(posted_at) END) / 3600.0 AS mean_reply_hours
FROM marked GROUP BY bank
