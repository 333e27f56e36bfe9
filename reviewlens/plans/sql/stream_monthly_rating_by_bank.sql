-- Monthly clean-review count and mean rating per bank code, by posting month.
WITH tagged AS (
    SELECT f.content AS review, f.score AS rating, f.posted_at AS date, a.bank AS bank
    FROM review_feed f JOIN bank_apps a ON f.app_id = a.app_id
    WHERE f.lang = 'en' AND f.country = 'et'),
clean AS (
    SELECT DISTINCT review, rating, date, bank FROM tagged
    WHERE review IS NOT NULL AND rating IS NOT NULL AND date IS NOT NULL)
SELECT bank, strftime(date, '%Y-%m') AS month, count(*)::BIGINT AS reviews,
       avg(rating)::DOUBLE AS avg_rating
FROM clean GROUP BY 1, 2
