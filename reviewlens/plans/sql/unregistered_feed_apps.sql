-- Feed apps missing from the registry, with volume and posting-time range.
SELECT app_id, count(*)::BIGINT AS rows, count(DISTINCT ingest_id)::BIGINT AS reviews,
       min(posted_at) AS first_posted, max(posted_at) AS last_posted
FROM review_feed
WHERE app_id NOT IN (SELECT app_id FROM bank_apps)
GROUP BY app_id
