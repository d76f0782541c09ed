"""DuckDB reference query for validating `plans.pages.redirect_resolve`. Follows redirects with a recursive CTE."""

from crawlsift.plans.records_sql import DESCRIBED_RECORDS

REDIRECT_ENDS = f"""
WITH RECURSIVE responses AS MATERIALIZED (
    SELECT target_uri, id,
        CASE WHEN http_status IN (301, 302, 303, 307, 308) AND http_location <> '' THEN CASE
            WHEN http_location NOT LIKE '/%' OR http_location LIKE '//%' THEN http_location
            ELSE regexp_replace(target_uri, '(?s)(://[^/?#]*).*', '\\1') || http_location
        END END AS next_uri
    FROM ({DESCRIBED_RECORDS})
    WHERE warc_type = 'response' AND http_status IS NOT NULL AND id IS NOT NULL AND captured_at IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY target_uri ORDER BY captured_at DESC, file_name DESC, file_offset DESC) = 1
), walks AS (
    SELECT target_uri, next_uri AS reached, [target_uri] AS passed FROM responses WHERE next_uri IS NOT NULL
    UNION ALL
    SELECT walks.target_uri, ahead.next_uri, list_append(passed, reached)
    FROM walks JOIN responses AS ahead ON ahead.target_uri = reached
    WHERE ahead.next_uri IS NOT NULL AND NOT list_contains(passed, reached)
), ends AS (
    SELECT walks.target_uri, reached, len(passed)::INT AS hops, ahead.id
    FROM walks LEFT JOIN responses AS ahead ON ahead.target_uri = reached
    WHERE ahead.next_uri IS NULL
)
SELECT target_uri,
    CASE WHEN hops IS NULL THEN 'loop' WHEN ends.id IS NULL THEN 'missing' ELSE 'resolved' END AS outcome,
    reached AS final_uri, hops, ends.id AS final_id
FROM responses LEFT JOIN ends USING (target_uri)
WHERE next_uri IS NOT NULL
"""
