-- Monthly mean ratings per bank as known at the end of each month in which reviews landed.
WITH reviews AS (
    SELECT a.bank, f.content, f.score, f.posted_at, min(f.fetched_at) AS known
    FROM review_feed f JOIN bank_apps a ON f.app_id = a.app_id
    WHERE f.lang = 'en' AND f.country = 'et'
      AND f.content IS NOT NULL AND f.score IS NOT NULL AND f.posted_at IS NOT NULL
    GROUP BY ALL),
monthly AS (
    SELECT bank, strftime(posted_at, '%Y-%m') AS month, strftime(known, '%Y-%m') AS known_month,
           count(*)::BIGINT AS new_reviews, sum(score) AS stars
    FROM reviews GROUP BY ALL)
SELECT bank, month, known_month, new_reviews,
       sum(new_reviews) OVER w::BIGINT AS reviews,
       sum(stars) OVER w / sum(new_reviews) OVER w AS avg_rating
FROM monthly WINDOW w AS (PARTITION BY bank, month ORDER BY known_month)
