"""DuckDB reference queries for validating some of the queries in `plans.records`."""

NON_SYSTEM_FILTER = (
    "coalesce(record_content_type, '') NOT IN ('application/warc-fields', 'text/dns')"
)

# `warc_records` enriched with each record's URL components, id, capture time and detected media type.
DESCRIBED_RECORDS = r"""
WITH cleaned AS (
    SELECT *,
        split_part(
            regexp_replace(regexp_replace(target_uri, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), '^(?i)url:', ''), '#', 1
        ) AS address,
        regexp_extract(
            address, '^(?is)(https?|ftp|file):(?://([^/?]*))?([^?]*)(.*)', ['scheme', 'authority', 'path', 'rest']
        ) AS piece,
        decode(payload[1:1024], 'replace') AS opening,
        hex(payload[1:8]) AS magic
    FROM warc_records
), cut AS (
    SELECT *,
        CASE WHEN piece.authority LIKE '%@%@%' THEN '' ELSE string_split(piece.authority, '@')[-1] END AS server,
        regexp_extract(server, '^(\[[^\]]*\]|[^:]*)', 1) AS server_name,
        piece.scheme <> '' AND regexp_full_match(substr(server, length(server_name) + 1), '(:[0-9]*)?') AS is_valid,
        regexp_extract(regexp_replace(opening, '(?s)<!--.*?(-->|$)|<\?.*?(\?>|$)', '', 'g'), '<[^!][^>]*>?') AS root
    FROM cleaned
), parts AS (
    SELECT *,
        CASE WHEN is_valid THEN lower(piece.scheme) END AS protocol,
        CASE WHEN is_valid THEN server_name END AS host,
        CASE WHEN is_valid THEN piece.path END AS path,
        CASE WHEN is_valid AND piece.rest <> '' THEN substr(piece.rest, 2) END AS query,
        translate(warc_date, '-TZ:', '') AS compact_date
    FROM cut
)
SELECT *,
    protocol || '::' || host || '::' || path || '::' || coalesce(query, 'null') || '::' || compact_date AS id,
    CASE WHEN regexp_full_match(warc_date, '\d{4}-\d\d-\d\dT([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d+)?Z')
        AND warc_date >= '0001' THEN try_cast(warc_date[1:19] AS TIMESTAMP) END AS captured_at,
    CASE
        WHEN payload IS NULL THEN NULL
        WHEN magic = '' THEN 'application/octet-stream'
        WHEN starts_with(opening, '%PDF-') THEN 'application/pdf'
        WHEN starts_with(opening, 'GIF8') THEN 'image/gif'
        WHEN starts_with(opening, '{\rtf') THEN 'application/rtf'
        WHEN magic LIKE '89504E47%' THEN 'image/png'
        WHEN magic LIKE 'FFD8FF%' THEN 'image/jpeg'
        WHEN magic LIKE '504B0304%' THEN 'application/zip'
        WHEN magic LIKE 'D0CF11E0%' THEN 'application/x-ole-storage'
        WHEN magic LIKE '1F8B08%' THEN 'application/gzip'
        WHEN regexp_matches(opening, '^\x{FEFF}?<\?xml') THEN CASE
            WHEN regexp_matches(root, '^<rss[\s/>]') THEN 'application/rss+xml'
            WHEN regexp_matches(root, '(?s)^<html(\s.*)?\sxmlns(:\w+)?\s*=\s*["'']http://www.w3.org/1999/xhtml["'']')
                THEN 'application/xhtml+xml'
            ELSE 'application/xml' END
        WHEN regexp_matches(opening, '(?i)<(html|!doctype html|head|body)') THEN 'text/html'
        WHEN NOT contains(opening, chr(0)) THEN 'text/plain'
        ELSE 'application/octet-stream'
    END AS content_type
FROM parts
"""

CONTENT_RECORDS = f"""
SELECT file_name, file_offset, record_id, warc_type, target_uri, record_content_type FROM warc_records WHERE {NON_SYSTEM_FILTER}
"""

URL_PARTS = f"SELECT file_name, file_offset, protocol, host, path, query FROM ({DESCRIBED_RECORDS})"

RECORD_IDS = f"SELECT file_name, file_offset, compact_date, id, captured_at FROM ({DESCRIBED_RECORDS})"

SNIFFED_TYPES = (
    f"SELECT file_name, file_offset, content_type FROM ({DESCRIBED_RECORDS})"
)

MALFORMED_REASONS = f"""
SELECT file_name, file_offset, target_uri,
    CASE
        WHEN record_content_type IS NULL THEN 'no_content_type'
        WHEN warc_date IS NULL THEN 'no_date'
        WHEN target_uri IS NULL THEN 'no_uri'
        WHEN NOT is_valid THEN 'bad_uri'
        WHEN payload IS NULL THEN 'no_payload'
    END AS reason
FROM ({DESCRIBED_RECORDS})
WHERE {NON_SYSTEM_FILTER} AND reason IS NOT NULL
"""

HEADER_LOOKUPS = """
SELECT file_name, file_offset,
    [h.value FOR h IN headers IF lower(h.name) = 'warc-ip-address'][1] AS ip_address,
    [h.value FOR h IN headers IF lower(h.name) = 'warc-payload-digest'][1] AS payload_digest,
    [h.value FOR h IN headers IF lower(h.name) = 'warc-refers-to'][1] AS refers_to,
    [h.value FOR h IN headers IF lower(h.name) = 'warc-truncated'][1] AS truncated,
    [h.value FOR h IN headers IF lower(h.name) = 'warc-concurrent-to'] AS concurrent_to,
    concat(
        '[', array_to_string([coalesce(h.name, 'null') || '=' || coalesce(h.value, 'null') FOR h IN headers], ', '), ']'
    ) AS header_text
FROM warc_records
"""
