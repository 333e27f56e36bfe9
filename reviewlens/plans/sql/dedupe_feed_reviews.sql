-- One row per (content, score, posted_at, bank): earliest ingest_id, its app,
-- and the number of distinct ingest_ids sharing the key.
WITH records AS (
    SELECT DISTINCT f.ingest_id, f.app_id, a.bank, f.content, f.score, f.posted_at
    FROM review_feed f JOIN bank_apps a ON f.app_id = a.app_id
    WHERE f.lang = 'en' AND f.country = 'et')
SELECT min(ingest_id) AS ingest_id, arg_min(app_id, ingest_id) AS app_id, bank, content, score,
       posted_at, count(*)::BIGINT AS copies
FROM records
GROUP BY bank, content, score, posted_at
