-- Exact mean of counted scores per bank and coerced rating, half-even to 4 places.
WITH h AS (
    SELECT bank, regexp_replace(rating, '^[\t\n\x0B\f\r\x{85}\p{Z}]+|[\t\n\x0B\f\r\x{85}\p{Z}]+$', '', 'g') AS rating_text, regexp_replace(sentiment_score, '^[\t\n\x0B\f\r\x{85}\p{Z}]+|[\t\n\x0B\f\r\x{85}\p{Z}]+$', '', 'g') AS score_text
    FROM review_handoff),
typed AS (
    SELECT bank,
           coalesce(CASE WHEN regexp_full_match(rating_text,
                                 '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?')
                         THEN TRY_CAST(trunc(TRY_CAST(rating_text AS DOUBLE)) AS INTEGER) END, 0)
               AS rating,
           CASE WHEN regexp_full_match(score_text,
                                       '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?')
                THEN TRY_CAST(score_text AS DECIMAL(38,18)) END AS score
    FROM h)
SELECT bank, rating, round_even(sum(score) / count(*), 4) AS mean_sentiment_score
FROM typed WHERE score IS NOT NULL AND score <> 0.5
GROUP BY bank, rating
