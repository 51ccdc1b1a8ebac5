-- One row per repository: its newest crawl.
SELECT nwo, repo_description, repo_topics, language, created_at, stars, readme, collected_at
FROM repositories
QUALIFY row_number() OVER (PARTITION BY nwo ORDER BY collected_at DESC) = 1
