"""DuckDB reference queries for validating some of the text store queries."""

LOOKUP_ANSWERS = """
SELECT request_id, asked.id, stored.id IS NOT NULL AS found, content_type, content
FROM store_gets AS asked LEFT JOIN text_store AS stored ON stored.id = asked.id
"""

NEAREST_CAPTURES = r"""
WITH dated AS (
    SELECT id, id[:-17] AS page, try_strptime(id[-14:], '%Y%m%d%H%M%S') AS moment
    FROM (SELECT id FROM store_gets UNION SELECT id FROM text_store)
    WHERE regexp_matches(id, '::\d{8}([01]\d|2[0-3])[0-5]\d[0-5]\d$') AND id[-14:] >= '0001' AND moment IS NOT NULL
), nearest AS (
    SELECT asked.id, stored.id AS matched_id, date_diff('second', asked.moment, stored.moment) AS offset_seconds,
        content_type, content
    FROM dated AS asked JOIN (SELECT * FROM dated JOIN text_store USING (id)) AS stored USING (page)
    QUALIFY row_number() OVER (PARTITION BY asked.id ORDER BY abs(offset_seconds), offset_seconds) = 1
)
SELECT request_id, matched_id, offset_seconds, content_type, content FROM store_gets LEFT JOIN nearest USING (id)
"""

ROUTED_CONTENTS = r"""
WITH tested AS (
    SELECT id, coalesce(content, '') AS content,
        regexp_matches(coalesce(content_type, ''), 'text/html|application/(xhtml\+xml|xml|rss\+xml)') AS is_markup,
        contains(coalesce(content_type, ''), 'text/plain') AS is_plain
    FROM text_store
)
SELECT 'html' AS kind, id, content FROM tested WHERE is_markup
UNION ALL SELECT 'plaintext', id, content FROM tested WHERE is_plain
UNION ALL SELECT 'others', id, content FROM tested WHERE NOT is_markup AND NOT is_plain
"""

LAST_CELL_WRITES = """
SELECT id, qualifier, cell_value, put_seq, put_at
FROM store_puts
WHERE id <> '' AND column_family = 'cf' AND qualifier IN ('contentType', 'content')
QUALIFY row_number() OVER (PARTITION BY id, qualifier ORDER BY put_seq DESC) = 1
"""

STORE_AFTER_PUTS = f"""
WITH cells AS ({LAST_CELL_WRITES})
SELECT id,
    CASE WHEN type_put.put_seq IS NULL THEN content_type ELSE type_put.cell_value END AS content_type,
    CASE WHEN content_put.put_seq IS NULL THEN content ELSE content_put.cell_value END AS content,
    greatest(type_put.put_seq, content_put.put_seq) AS last_put_seq
FROM text_store
FULL JOIN (SELECT * FROM cells WHERE qualifier = 'contentType') AS type_put USING (id)
FULL JOIN (SELECT * FROM cells WHERE qualifier = 'content') AS content_put USING (id)
"""

ANSWERS_AFTER_PUTS = f"""
SELECT request_id, asked.id, stored.id IS NOT NULL AS found, content_type, content, last_put_seq
FROM store_gets AS asked LEFT JOIN ({STORE_AFTER_PUTS}) AS stored ON asked.id = stored.id
"""
