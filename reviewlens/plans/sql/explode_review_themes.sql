-- One row per stored review and theme piece, classed by rating.
WITH v AS (
    SELECT f.review_id, b.bank_name, f.rating, f.review_text, f.sentiment_label,
           f.sentiment_score::DOUBLE AS sentiment_score, f.identified_themes, f.review_date
    FROM review_facts f JOIN bank_directory b ON f.bank_id = b.bank_id),
themed AS (
    SELECT *, regexp_replace(identified_themes, '^[\t\n\x0B\f\r\x{85}\p{Z}]+|[\t\n\x0B\f\r\x{85}\p{Z}]+$', '', 'g') AS trimmed
    FROM v WHERE identified_themes IS NOT NULL),
parts AS (
    SELECT *, string_split(trimmed, ',') AS pieces FROM themed WHERE trimmed <> 'nan'),
e AS (
    SELECT review_id, i::INT AS piece, bank_name, rating, review_date, sentiment_label,
           sentiment_score,
           regexp_replace(pieces[i], '^[\t\n\x0B\f\r\x{85}\p{Z}]+|[\t\n\x0B\f\r\x{85}\p{Z}]+$', '', 'g') AS theme,
           CASE WHEN rating >= 4 THEN 'Driver' WHEN rating <= 2 THEN 'Pain Point'
                ELSE 'Neutral' END AS theme_type
    FROM parts, LATERAL (SELECT unnest(generate_series(1, len(pieces))) AS i))
SELECT review_id, piece, bank_name, rating, theme, theme_type FROM e
