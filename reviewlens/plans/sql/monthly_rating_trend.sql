-- Mean rating per calendar month over dated reviews.
WITH v AS (
    SELECT f.review_id, b.bank_name, f.rating, f.review_text, f.sentiment_label,
           f.sentiment_score::DOUBLE AS sentiment_score, f.identified_themes, f.review_date
    FROM review_facts f JOIN bank_directory b ON f.bank_id = b.bank_id)
SELECT strftime(review_date, '%Y-%m') AS month, count(*)::BIGINT AS reviews,
       avg(rating)::DOUBLE AS avg_rating
FROM v WHERE review_date IS NOT NULL GROUP BY 1
