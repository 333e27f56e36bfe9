-- Per registered app: landed rows and how many fall out at each cleaning stage.
WITH rows_ AS (
    SELECT f.*, a.bank, (f.lang = 'en' AND f.country = 'et') AS in_locale
    FROM review_feed f JOIN bank_apps a ON f.app_id = a.app_id),
per_app AS (
    SELECT app_id, bank, count(*) AS landed, count(DISTINCT ingest_id) AS ids,
           count(DISTINCT ingest_id) FILTER (WHERE NOT in_locale) AS off_locale,
           count(DISTINCT ingest_id) FILTER (WHERE in_locale) AS locale_ids
    FROM rows_ GROUP BY app_id, bank),
keys AS (SELECT DISTINCT app_id, content, score, posted_at FROM rows_ WHERE in_locale),
per_key AS (
    SELECT app_id, count(*) AS keys,
           count(*) FILTER (WHERE content IS NULL OR score IS NULL OR posted_at IS NULL)
               AS incomplete,
           count(*) FILTER (WHERE content IS NOT NULL AND score IS NOT NULL
                            AND posted_at IS NOT NULL
                            AND regexp_full_match(content, '[\t\n\x0B\f\r\x{85}\p{Z}]*')) AS blank
    FROM keys GROUP BY app_id)
SELECT p.app_id, p.bank, p.landed::BIGINT AS landed, (p.landed - p.ids)::BIGINT AS replays,
       p.off_locale::BIGINT AS off_locale,
       (p.locale_ids - coalesce(k.keys, 0))::BIGINT AS duplicates,
       coalesce(k.incomplete, 0)::BIGINT AS incomplete,
       (coalesce(k.keys, 0) - coalesce(k.incomplete, 0))::BIGINT AS kept,
       coalesce(k.blank, 0)::BIGINT AS blank
FROM per_app p LEFT JOIN per_key k ON p.app_id = k.app_id
