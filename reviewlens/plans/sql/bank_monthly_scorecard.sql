-- Monthly volume, rating, pain-point share and sentiment per bank.
WITH v AS (
    SELECT f.review_id, b.bank_name, f.rating, f.review_text, f.sentiment_label,
           f.sentiment_score::DOUBLE AS sentiment_score, f.identified_themes, f.review_date
    FROM review_facts f JOIN bank_directory b ON f.bank_id = b.bank_id)
SELECT bank_name, strftime(review_date, '%Y-%m') AS month, count(*)::BIGINT AS reviews,
       avg(rating)::DOUBLE AS avg_rating,
       (count(*) FILTER (WHERE rating <= 2))::DOUBLE / count(*)::DOUBLE AS pain_point_share,
       count(*) FILTER (WHERE sentiment_score IS NOT NULL AND sentiment_score <> 0.5)::BIGINT
           AS scored,
       (sum(sentiment_score::DECIMAL(20,4)) FILTER (WHERE sentiment_score IS NOT NULL
                                                    AND sentiment_score <> 0.5))::DOUBLE
           / (count(*) FILTER (WHERE sentiment_score IS NOT NULL AND sentiment_score <> 0.5))::DOUBLE
           AS mean_sentiment
FROM v WHERE review_date IS NOT NULL GROUP BY 1, 2
