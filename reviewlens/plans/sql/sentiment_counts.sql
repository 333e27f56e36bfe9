-- Reviews per sentiment label (null as UNSCORED), largest first.
WITH v AS (
    SELECT f.review_id, b.bank_name, f.rating, f.review_text, f.sentiment_label,
           f.sentiment_score::DOUBLE AS sentiment_score, f.identified_themes, f.review_date
    FROM review_facts f JOIN bank_directory b ON f.bank_id = b.bank_id),
g AS (SELECT coalesce(sentiment_label, 'UNSCORED') AS sentiment_label, count(*)::BIGINT AS reviews
      FROM v GROUP BY 1)
SELECT sentiment_label, reviews,
       row_number() OVER (ORDER BY reviews DESC, sentiment_label ASC)::INT AS rank
FROM g
