"""DuckDB reference queries for validating some of the queries in `plans.reports`."""

from crawlsift.plans.records_sql import DESCRIBED_RECORDS, NON_SYSTEM_FILTER

LARGEST_PAYLOADS = f"""
SELECT content_type,
    row_number() OVER by_size::INT AS size_rank,
    file_name, file_offset, target_uri, payload_length
FROM (
    SELECT DISTINCT content_type, file_name, file_offset, target_uri, octet_length(payload) AS payload_length
    FROM ({DESCRIBED_RECORDS})
    WHERE {NON_SYSTEM_FILTER} AND octet_length(payload) > 0
)
WINDOW by_size AS (PARTITION BY content_type ORDER BY payload_length DESC, file_name, file_offset)
QUALIFY size_rank <= 10
"""

SHARED_IDS = f"""
SELECT id,
    count(*) AS records,
    count(*) FILTER (warc_type = 'response') AS responses,
    count(DISTINCT target_uri) AS distinct_uris,
    count(DISTINCT payload) FILTER (octet_length(payload) > 0) AS distinct_payloads
FROM (
    SELECT DISTINCT file_name, file_offset, id, warc_type, target_uri, payload
    FROM ({DESCRIBED_RECORDS})
    WHERE {NON_SYSTEM_FILTER} AND id IS NOT NULL AND record_content_type IS NOT NULL AND payload IS NOT NULL
)
GROUP BY id
HAVING count(*) > 1
"""

DIGEST_MATCHES = """
WITH responses AS (
    SELECT DISTINCT file_name, file_offset,
        [lower(h.value) FOR h IN headers IF lower(h.name) = 'warc-payload-digest'][1] AS recorded,
        unhex(sha1(payload))::BIT::VARCHAR AS bits
    FROM warc_records
    WHERE warc_type = 'response' AND payload IS NOT NULL
), checked AS (
    SELECT *, CASE WHEN recorded LIKE 'sha1:%' THEN recorded[6:] = array_to_string(
        ['abcdefghijklmnopqrstuvwxyz234567'[('0b' || bits[i:i + 4])::INT + 1] FOR i IN range(1, 160, 5)], ''
    ) END AS matches
    FROM responses
)
SELECT file_name,
    count(*) AS responses,
    count(*) FILTER (matches) AS matched,
    count(*) FILTER (NOT matches) AS mismatched,
    count(*) FILTER (matches IS NULL) AS unchecked,
    min(file_offset) FILTER (NOT matches) AS first_bad_offset
FROM checked
GROUP BY file_name
"""
