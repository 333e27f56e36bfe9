-- Banks with the highest and lowest mean rating (ties by name).
WITH v AS (
    SELECT f.review_id, b.bank_name, f.rating, f.review_text, f.sentiment_label,
           f.sentiment_score::DOUBLE AS sentiment_score, f.identified_themes, f.review_date
    FROM review_facts f JOIN bank_directory b ON f.bank_id = b.bank_id),
g AS (SELECT bank_name, avg(rating) AS a FROM v GROUP BY bank_name)
SELECT (SELECT bank_name FROM g ORDER BY a DESC, bank_name ASC LIMIT 1) AS best_bank,
       (SELECT bank_name FROM g ORDER BY a ASC, bank_name DESC LIMIT 1) AS worst_bank
