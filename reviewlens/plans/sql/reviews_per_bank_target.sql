-- Clean reviews per registered bank code against the 400-review minimum.
WITH tagged AS (
    SELECT f.content AS review, f.score AS rating, f.posted_at AS date, a.bank AS bank
    FROM review_feed f JOIN bank_apps a ON f.app_id = a.app_id
    WHERE f.lang = 'en' AND f.country = 'et'),
clean AS (
    SELECT DISTINCT review, rating, date, bank FROM tagged
    WHERE review IS NOT NULL AND rating IS NOT NULL AND date IS NOT NULL),
banks AS (SELECT DISTINCT bank FROM bank_apps)
SELECT b.bank, count(c.bank)::BIGINT AS reviews, count(c.bank) >= 400 AS target_met
FROM banks b LEFT JOIN clean c ON c.bank = b.bank
GROUP BY b.bank
