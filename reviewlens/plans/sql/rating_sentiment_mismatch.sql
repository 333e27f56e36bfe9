-- Per bank, star ratings that disagree with the sentiment label.
WITH v AS (
    SELECT f.review_id, b.bank_name, f.rating, f.review_text, f.sentiment_label,
           f.sentiment_score::DOUBLE AS sentiment_score, f.identified_themes, f.review_date
    FROM review_facts f JOIN bank_directory b ON f.bank_id = b.bank_id),
g AS (SELECT bank_name, count(*) AS reviews,
             count(*) FILTER (WHERE rating >= 4 AND sentiment_label = 'NEGATIVE') AS high_negative,
             count(*) FILTER (WHERE rating <= 2 AND sentiment_label = 'POSITIVE') AS low_positive
      FROM v GROUP BY bank_name)
SELECT bank_name, reviews::BIGINT AS reviews, high_negative::BIGINT AS high_negative,
       low_positive::BIGINT AS low_positive,
       (high_negative + low_positive)::DOUBLE / reviews::DOUBLE AS mismatch_share
FROM g
