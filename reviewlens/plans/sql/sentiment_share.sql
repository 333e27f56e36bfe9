-- Percentage of reviews per sentiment label, half-even to 2 places.
WITH v AS (
    SELECT f.review_id, b.bank_name, f.rating, f.review_text, f.sentiment_label,
           f.sentiment_score::DOUBLE AS sentiment_score, f.identified_themes, f.review_date
    FROM review_facts f JOIN bank_directory b ON f.bank_id = b.bank_id),
g AS (SELECT coalesce(sentiment_label, 'UNSCORED') AS sentiment_label, count(*) AS reviews
      FROM v GROUP BY 1)
SELECT sentiment_label,
       round_even(reviews::DOUBLE * 100.0::DOUBLE / (SELECT sum(reviews) FROM g)::DOUBLE, 2) AS pct
FROM g
