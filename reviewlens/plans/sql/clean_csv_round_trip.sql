-- The clean table after a CSV round trip: only empty review text turns null.
WITH tagged AS (
    SELECT f.content AS review, f.score AS rating, f.posted_at AS date, a.bank AS bank
    FROM review_feed f JOIN bank_apps a ON f.app_id = a.app_id
    WHERE f.lang = 'en' AND f.country = 'et'),
deduped AS (SELECT DISTINCT review, rating, date, bank FROM tagged)
SELECT CASE WHEN review = '' THEN NULL ELSE review END AS review, rating,
       strftime(date, '%Y-%m-%d') AS date, bank, 'Google Play' AS source
FROM deduped
WHERE review IS NOT NULL AND rating IS NOT NULL AND date IS NOT NULL
