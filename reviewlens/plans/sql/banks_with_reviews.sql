-- Banks with at least one stored review.
WITH v AS (
    SELECT f.review_id, b.bank_name, f.rating, f.review_text, f.sentiment_label,
           f.sentiment_score::DOUBLE AS sentiment_score, f.identified_themes, f.review_date
    FROM review_facts f JOIN bank_directory b ON f.bank_id = b.bank_id)
SELECT DISTINCT bank_name FROM v
