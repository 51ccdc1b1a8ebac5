-- Legacy first-use rows with parsed UTC dates; rows whose date text does not parse are left out.
WITH x AS (
    SELECT repo_nwo AS nwo, agent, first_agent_commit AS s,
           regexp_extract(first_agent_commit,
               '^(\d{4}-\d{2}-\d{2})[T ](\d{2}:\d{2}:\d{2})(\.\d+)?(Z|[+-]\d{2}(?::?\d{2})?)?$',
               ['d', 't', 'f', 'z']) AS p
    FROM legacy_first_use
),
y AS (
    SELECT nwo, agent, s,
           CASE WHEN p.d <> '' THEN
               try_cast(p.d || 'T' || p.t || left(p.f, 7) || CASE WHEN p.z = '' THEN 'Z' ELSE p.z END AS TIMESTAMPTZ)
           END AS first_use_date
    FROM x
)
SELECT nwo, agent, first_use_date FROM y WHERE s IS NULL OR first_use_date IS NOT NULL
