-- The current version of every commit and pull request after the whole stream has arrived.
SELECT activity_id, nwo, kind, ts, author, head_branch, message, ingested_at
FROM activity
QUALIFY row_number() OVER (PARTITION BY activity_id ORDER BY ingested_at DESC) = 1
