-- Accepted hand-off rows numbered after the largest stored review_id.
WITH banks AS (
    SELECT bank_id, regexp_replace(bank_name, '^[\t\n\x0B\f\r\x{85}\p{Z}]+|[\t\n\x0B\f\r\x{85}\p{Z}]+$', '', 'g') AS name, regexp_replace(app_name, '^[\t\n\x0B\f\r\x{85}\p{Z}]+|[\t\n\x0B\f\r\x{85}\p{Z}]+$', '', 'g') AS app FROM bank_directory),
candidates AS (
    SELECT name AS alias, bank_id, 1 AS kind FROM banks
    UNION ALL
    SELECT app, bank_id, 1 FROM banks WHERE app IS NOT NULL AND app <> '' AND app <> name
    UNION ALL
    SELECT DISTINCT a.alias, b.bank_id, 2 FROM bank_aliases a JOIN banks b ON a.bank_name = b.name),
alias_map AS (
    SELECT alias, arg_max(bank_id, kind * 1000000000000 + bank_id)::BIGINT AS bank_id
    FROM candidates GROUP BY alias),
h AS (
    SELECT h.*, regexp_replace(h.bank, '^[\t\n\x0B\f\r\x{85}\p{Z}]+|[\t\n\x0B\f\r\x{85}\p{Z}]+$', '', 'g') AS bank_key, regexp_replace(h.rating, '^[\t\n\x0B\f\r\x{85}\p{Z}]+|[\t\n\x0B\f\r\x{85}\p{Z}]+$', '', 'g') AS rating_text,
           regexp_replace(h.sentiment_score, '^[\t\n\x0B\f\r\x{85}\p{Z}]+|[\t\n\x0B\f\r\x{85}\p{Z}]+$', '', 'g') AS score_text
    FROM review_handoff h),
r AS (
    SELECT h.*, m.bank_id AS resolved,
           CASE WHEN regexp_full_match(score_text, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?')
                THEN round(TRY_CAST(score_text AS DECIMAL(38,30)), 4) END AS rounded,
           CASE WHEN regexp_full_match(score_text, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?')
                THEN TRY_CAST(score_text AS DOUBLE) END AS score_double
    FROM h LEFT JOIN alias_map m ON h.bank_key = m.alias),
checked AS (
    SELECT *,
        CASE
          WHEN resolved IS NULL THEN 'unknown_bank'
          WHEN rating_text IS NULL OR NOT regexp_full_match(rating_text, '[+-]?[0-9]+')
               OR TRY_CAST(rating_text AS INTEGER) IS NULL THEN 'bad_rating'
          WHEN NOT (sentiment_score IS NULL OR regexp_full_match(sentiment_score, '[\t\n\x0B\f\r\x{85}\p{Z}]*')
                    OR lower(score_text) = 'nan'
                    OR regexp_full_match(score_text, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?'))
            THEN 'bad_score'
          WHEN length(sentiment_label) > 50 THEN 'label_too_long'
          WHEN coalesce(abs(rounded) >= 10, abs(score_double) >= 10, false) THEN 'score_out_of_range'
        END AS reason
    FROM r),
facts AS (
    SELECT line_no, resolved::INT AS bank_id, review AS review_text,
           TRY_CAST(rating_text AS INTEGER) AS rating,
           CASE WHEN regexp_full_match(regexp_extract(date, '^[\t\n\x0B\f\r\x{85}\p{Z}]*([^\t\n\x0B\f\r\x{85}\p{Z}]+)', 1),
                                       '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}')
                THEN TRY_CAST(regexp_extract(date, '^[\t\n\x0B\f\r\x{85}\p{Z}]*([^\t\n\x0B\f\r\x{85}\p{Z}]+)', 1) AS DATE)
           END AS review_date,
           sentiment_label, rounded::DECIMAL(5,4) AS sentiment_score, identified_themes,
           'Google Play Store' AS source
    FROM checked WHERE reason IS NULL)
SELECT ((SELECT coalesce(max(review_id), 0) FROM review_facts)
        + row_number() OVER (ORDER BY line_no))::BIGINT AS review_id,
       bank_id, review_text, rating, review_date, sentiment_label, sentiment_score,
       identified_themes, source
FROM facts
