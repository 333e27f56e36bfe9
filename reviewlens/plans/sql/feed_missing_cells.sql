-- Null cells over the five clean columns of the deduplicated tagged feed.
WITH deduped AS (
    SELECT DISTINCT f.content AS review, f.score AS rating, f.posted_at AS date, a.bank AS bank
    FROM review_feed f JOIN bank_apps a ON f.app_id = a.app_id
    WHERE f.lang = 'en' AND f.country = 'et'),
counts AS (
    SELECT count(*) AS n,
           coalesce(sum((review IS NULL)::INT + (rating IS NULL)::INT + (date IS NULL)::INT
                        + (bank IS NULL)::INT), 0) AS missing
    FROM deduped)
SELECT n::BIGINT AS rows, missing::BIGINT AS missing_cells, (n * 5)::BIGINT AS total_cells,
       CASE WHEN n = 0 THEN NULL ELSE missing::DOUBLE * 100.0::DOUBLE / (n * 5)::DOUBLE END
           AS missing_pct,
       CASE WHEN n = 0 THEN NULL ELSE missing::DOUBLE * 100.0::DOUBLE / (n * 5)::DOUBLE < 5 END
           AS target_met
FROM counts
