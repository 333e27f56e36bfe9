-- Joined reviews numbered by ascending date, undated last, review_id within a date.
WITH v AS (
    SELECT f.review_id, b.bank_name, f.rating, f.review_text, f.sentiment_label,
           f.sentiment_score::DOUBLE AS sentiment_score, f.identified_themes, f.review_date
    FROM review_facts f JOIN bank_directory b ON f.bank_id = b.bank_id)
SELECT row_number() OVER (ORDER BY review_date ASC NULLS LAST, review_id)::BIGINT AS position,
       review_id, bank_name, review_date, rating
FROM v
