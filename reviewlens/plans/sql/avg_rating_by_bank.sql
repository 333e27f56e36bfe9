-- Mean rating per bank, ranked highest first, ties by name.
WITH v AS (
    SELECT f.review_id, b.bank_name, f.rating, f.review_text, f.sentiment_label,
           f.sentiment_score::DOUBLE AS sentiment_score, f.identified_themes, f.review_date
    FROM review_facts f JOIN bank_directory b ON f.bank_id = b.bank_id),
g AS (SELECT bank_name, count(*)::BIGINT AS reviews, avg(rating)::DOUBLE AS avg_rating
      FROM v GROUP BY bank_name)
SELECT bank_name, reviews, avg_rating,
       row_number() OVER (ORDER BY avg_rating DESC, bank_name ASC)::INT AS rank
FROM g
