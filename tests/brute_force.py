"""Brute-force, in-memory reference implementations of the queries. Each method is named after the query it checks."""

import hashlib
import re
from collections import Counter, defaultdict
from collections.abc import Callable, Iterable
from functools import cached_property
from itertools import groupby
from types import SimpleNamespace

import pyarrow.parquet as pq

from crawlsift import media
from tests import plain

SYSTEM_TYPES = ("application/warc-fields", "text/dns")
KIND_BY_MEDIA_TYPE = dict.fromkeys(
    [media.HTML, media.XHTML, media.XML, media.RSS], "html"
) | {media.PLAIN: "plaintext"}
PROMOTED_HEADERS = {
    "warc_type": "WARC-Type",
    "record_id": "WARC-Record-ID",
    "target_uri": "WARC-Target-URI",
    "warc_date": "WARC-Date",
    "record_content_type": "Content-Type",
}


def group_by(rows: Iterable, key: Callable) -> dict[object, list]:
    groups = defaultdict(list)
    for row in rows:
        groups[key(row)].append(row)
    return groups


def place(row) -> tuple[str, int]:
    return row.file_name, row.file_offset


def distinct(rows: Iterable) -> list:
    """Deduplicate and sort records by file name and offset."""
    return sorted({place(row): row for row in rows}.values(), key=place)


def md5(content: bytes | str | None) -> str | None:
    encoded = content.encode() if isinstance(content, str) else content
    return None if encoded is None else hashlib.md5(encoded).hexdigest()


def length(content: bytes | str | None) -> int | None:
    return None if content is None else len(content)


def count_values(rows: list, column: str, *values: str) -> list[int]:
    return [sum(getattr(row, column) == value for row in rows) for value in values]


def extract_rows(records: Iterable) -> list[SimpleNamespace]:
    rows = []
    for record in records:
        if record.record_content_type in SYSTEM_TYPES:
            continue
        row = SimpleNamespace(**vars(record), document=plain.document(record.payload))
        row.id, row.captured_at = plain.record_id(
            row.target_uri, row.warc_date
        ), plain.parse_capture_time(row.warc_date)
        row.content_type, row.status, row.content, _ = row.document
        if None in (row.id, row.record_content_type, row.payload):
            row.content_type, row.status, row.content = None, "malformed", None
        elif row.status == "error":
            row.content_type = "ERROR"
        elif row.content_type == media.HTML:
            row.content = plain.decode(row.payload)
        row.kind = row.content_type and KIND_BY_MEDIA_TYPE.get(
            row.content_type, "others"
        )
        rows.append(row)
    return rows


class BruteForceReference:
    def __init__(self, folder: str):
        self.folder = folder

    def table(self, name: str) -> list[SimpleNamespace]:
        return [
            SimpleNamespace(**row)
            for row in pq.read_table(f"{self.folder}/{name}.parquet").to_pylist()
        ]

    @cached_property
    def records(self):
        return self.table("warc_records")

    @cached_property
    def extraction(self):
        return extract_rows(self.records)

    @cached_property
    def sound(self):
        return distinct(row for row in self.extraction if row.status != "malformed")

    @cached_property
    def files(self):
        return [(row, plain.document(row.content)) for row in self.table("loose_files")]

    @cached_property
    def archived(self):
        rows = []
        for archive in self.table("archive_files"):
            for offset, headers, block in plain.parse_archive_records(archive.content)[
                0
            ]:
                row = SimpleNamespace(
                    file_name=archive.file_path,
                    file_offset=offset,
                    headers=headers,
                    block=block,
                )
                vars(row).update(
                    (column, plain.get_header(headers, name))
                    for column, name in PROMOTED_HEADERS.items()
                )
                *row.http, row.payload = plain.parse_http_message(
                    row.record_content_type, block
                )
                rows.append(row)
        return rows

    @cached_property
    def captures(self):
        successful = [
            r
            for r in self.sound
            if (r.warc_type, r.http_status, r.status) == ("response", 200, "ok")
        ]
        ordered = sorted(
            (row for row in successful if row.captured_at),
            key=lambda row: (row.captured_at, place(row)),
        )
        return group_by(ordered, lambda row: plain.build_page_key(row.target_uri))

    @cached_property
    def fresh(self):
        return {
            row.id: row
            for row in self.sound
            if row.status != "error" and row.warc_type != "request"
        }

    # Documents

    def texts(self, *media_types: str, counted: bool = False):
        matching = [
            (row, doc) for row, doc in self.files if doc.content_type in media_types
        ]
        return [
            (row.file_path, doc.status, *[doc.parts][:counted], doc.text)
            for row, doc in matching
        ]

    def html_to_text(self):
        return [
            (page.page_id, page.html and plain.extract_html_text(page.html))
            for page in self.table("pages")
        ]

    def office_type_detect(self):
        return [
            (
                row.file_path,
                doc.content_type,
                doc[:2] in [(media.ZIP, "error"), (media.COMPOUND, "error")],
            )
            for row, doc in self.files
        ]

    def extract_text(self):
        return [(row.file_path, *doc[:3]) for row, doc in self.files]

    def pdf_to_text(self):
        return self.texts(media.PDF, counted=True)

    def word_to_text(self):
        return self.texts(media.DOCX, media.ODT)

    def spreadsheet_to_text(self):
        return self.texts(media.XLSX, counted=True)

    def slides_to_text(self):
        return self.texts(media.PPTX, counted=True)

    def rtf_to_text(self):
        return self.texts(media.RTF)

    def legacy_word_to_text(self):
        return self.texts(media.DOC)

    def container_unpack(self):
        return [
            (row.file_path, *member)
            for row, _ in self.files
            for member in plain.iter_archive_members(row.content)
        ]

    def file_text_job(self):
        return [
            (row.file_path, plain.extract_file_text(row.content))
            for row, _ in self.files
        ]

    def mail_part_text(self):
        files = self.table("loose_files") + self.table("inbox_files")
        return [
            (row.file_path, n, *part)
            for row in files
            for n, part in enumerate(plain.iter_mail_parts(row.content), 1)
        ]

    def charset_text_job(self):
        def transcode_text(payload, declared_type=None, raw_types=(media.PLAIN,)):
            transcoded = plain.transcode_to_utf8(payload, declared_type)
            if transcoded != payload:
                return (
                    transcoded.decode()
                    if plain.sniff(payload) in raw_types
                    else plain.extract_html_text(transcoded.decode())
                )

        for row in extract_rows(self.archived):
            if row.status != "malformed":
                yield row.kind, row.id, transcode_text(
                    row.payload, row.http[1], (media.PLAIN, media.HTML)
                ) or row.content
        for row in self.table("loose_files"):
            content = transcode_text(row.content) or plain.extract_file_text(
                row.content
            )
            yield "files", row.file_path, (
                content if len(content) <= 100_000 else "FAILED"
            )

    def file_type_filter(self):
        return [
            (row.file_path, doc.content_type, plain.extract_file_text(row.content))
            for row, doc in self.files
            if doc.content_type in (media.PDF, media.PLAIN, media.DOCX, media.XLSX)
        ]

    def failed_file_causes(self):
        for row, doc in self.files:
            if doc.text is None or len(doc.text) > 100_000:
                cause = (
                    "unreadable"
                    if row.content is None
                    else "too_long" if doc.text else "parse_error"
                )
                yield row.file_path, doc.content_type, cause, length(doc.text), doc.text

    def file_extension_audit(self):
        def group_key(file):
            _, dot, extension = file[0].file_path.rpartition("/")[2].rpartition(".")
            return plain.lower(extension) if dot else "", file[
                1
            ].content_type or "unreadable"

        for key, files in group_by(self.files, group_key).items():
            yield *key, len(files), sum(row.file_size for row, _ in files), min(
                row.file_path for row, _ in files
            )

    def last_changes(self):
        ordered = sorted(
            self.table("file_changes"),
            key=lambda change: (change.changed_at, change.change_id),
        )
        return {change.file_path: change for change in ordered}

    def file_text_refresh(self):
        modified_at = {row.file_path: row.modified_at for row, _ in self.files}
        applied = {
            p: c
            for p, c in self.last_changes().items()
            if c.changed_at >= modified_at.get(p, c.changed_at)
        }
        unchanged = [
            (path, text, None)
            for path, text in self.file_text_job()
            if path not in applied
        ]
        return unchanged + [
            (p, plain.extract_file_text(c.content), c.change_id)
            for p, c in applied.items()
            if not c.is_deleted
        ]

    def stream_file_text(self):
        upserts = (
            change for change in self.last_changes().values() if not change.is_deleted
        )
        return [
            (c.file_path, c.change_id, c.changed_at, plain.extract_file_text(c.content))
            for c in upserts
        ]

    # Archives

    def warc_scan(self):
        return [
            (
                *place(row),
                row.headers,
                *(getattr(row, column) for column in PROMOTED_HEADERS),
                len(row.block),
                md5(row.block),
            )
            for row in self.archived
        ]

    def http_payload_split(self):
        return [
            (r.file_name, r.record_id, *r.http, length(r.payload), md5(r.payload))
            for r in self.archived
        ]

    def archive_integrity_audit(self):
        for archive in self.table("archive_files"):
            magic = (archive.content or b"")[:5]
            packaging = (
                "gzip"
                if magic[:2] == b"\x1f\x8b"
                else {b"": "empty", b"WARC/": "plain"}.get(magic, "other")
            )
            records, truncated = plain.parse_archive_records(archive.content)
            system_count = sum(
                plain.get_header(headers, "Content-Type") in SYSTEM_TYPES
                for _, headers, _ in records
            )
            splittable = 0 < len(records) == len({offset for offset, _, _ in records})
            yield archive.file_path, packaging, len(
                records
            ), system_count, truncated, splittable

    def stream_archive_extract(self):
        rows = extract_rows(self.archived)
        return [
            (r.file_name, r.id, r.kind, r.content_type, r.status, r.content)
            for r in rows
            if r.kind
        ]

    def archive_job_resume(self):
        by_archive = group_by(extract_rows(self.archived), lambda row: row.file_name)
        for archive in self.table("archive_files"):
            rows = by_archive[archive.file_path]
            kind_counts = count_values(rows, "kind", "html", "plaintext", "others")
            yield archive.file_path, *kind_counts, *count_values(
                rows, "status", "error", "malformed"
            )

    # Records

    def warc_extract(self):
        return [
            (*place(row), row.id, row.content_type, row.kind, row.status, row.content)
            for row in self.extraction
        ]

    def routed_table_job(self):
        extracted = (
            row for row in self.extraction if row.status in ("ok", "unsupported")
        )
        return [
            (row.kind, *place(row), row.id, row.content_type, row.status, row.content)
            for row in extracted
        ]

    def stream_record_extract(self):
        extracted = (row for row in self.sound if row.status != "error")
        return [
            (*place(row), row.id, row.kind, row.content_type, row.status, row.content)
            for row in extracted
        ]

    def quarantine(self):
        for row in distinct(
            row for row in self.extraction if row.status in ("error", "malformed")
        ):
            truncated = any(
                plain.lower(header["name"]) == "warc-truncated"
                for header in row.headers
            )
            yield *place(row), row.id, row.status, row.document.content_type, length(
                row.payload
            ), truncated

    def xml_to_text(self):
        xml_records = (
            row
            for row in self.records
            if plain.sniff(row.payload) in (media.XML, media.RSS)
        )
        return [(*place(row), *plain.document(row.payload)[:3]) for row in xml_records]

    def archived_container_text(self):
        valid = (row for row in self.extraction if row.status != "malformed")
        return [
            (*place(row), row.id, *member)
            for row in valid
            for member in plain.iter_archive_members(row.payload)
        ]

    def html_charset_decode(self):
        def parse_charset(text):
            match = re.search("charset=[\"']?([a-z0-9-]*)", plain.lower(text or ""))
            return match and match[1]

        for row in self.records:
            if plain.sniff(row.payload) == media.HTML:
                candidates = [
                    ("utf-8" if row.payload.startswith(plain.BOM) else None, "bom"),
                    (parse_charset(row.http_content_type), "header"),
                    (parse_charset(row.payload[:1024].decode("latin-1")), "page"),
                    ("utf-8", "default"),
                ]
                charset, source = next(
                    candidate
                    for candidate in candidates
                    if candidate[0] in plain.CHARSETS
                )
                yield *place(row), charset, source, row.payload.removeprefix(
                    plain.BOM
                ).decode(charset, "replace")

    def html_folder_text_job(self):
        for row in self.extraction:
            if row.kind == "html":
                was_html = plain.sniff(row.content.encode()) == media.HTML
                yield row.id, was_html, (
                    plain.extract_html_text(row.content) if was_html else row.content
                )

    # Reports

    def extraction_report(self):
        groups = group_by(
            self.extraction,
            lambda row: (
                row.kind or "(none)",
                row.content_type or "(none)",
                row.status,
            ),
        )
        for key, rows in groups.items():
            sizes = sum(len(row.payload or b"") for row in rows), sum(
                len(row.content or "") for row in rows
            )
            yield *key, len(rows), *sizes, len(rows) / len(self.extraction)

    def host_extraction_profile(self):
        for host, rows in group_by(
            self.sound, lambda row: plain.lower(plain.parse_url(row.target_uri)[1])
        ).items():
            counts = (
                len(rows),
                *count_values(rows, "kind", "html", "plaintext", "others"),
                *count_values(rows, "status", "error"),
            )
            sizes = sum(len(row.payload) for row in rows), sum(
                len(row.content or "") for row in rows
            )
            capture_times = [row.captured_at for row in rows if row.captured_at]
            yield host, *counts, *sizes, min(capture_times, default=None), max(
                capture_times, default=None
            )

    def declared_vs_detected_type(self):
        pairs = [
            (
                plain.lower(
                    (row.http_content_type or "").partition(";")[0].strip(" \t")
                )
                or "(none)",
                plain.document(row.payload).content_type,
            )
            for row in distinct(self.records)
            if row.warc_type == "response"
            and row.http_status is not None
            and row.payload
        ]
        totals = Counter(declared for declared, _ in pairs)
        return [
            (*pair, count, count / totals[pair[0]], pair[0] == pair[1])
            for pair, count in Counter(pairs).items()
        ]

    def stream_hourly_outcomes(self):
        timestamped = (row for row in self.extraction if row.captured_at)
        for hour, rows in group_by(
            timestamped, lambda row: row.captured_at.replace(minute=0, second=0)
        ).items():
            status_counts = count_values(
                rows, "status", "ok", "unsupported", "error", "malformed"
            )
            yield hour, len(rows), *status_counts, sum(
                len(row.payload or b"") for row in rows
            )

    # Pages

    def latest_page_text(self):
        for page, [*earlier, latest] in self.captures.items():
            yield page, len(
                earlier
            ) + 1, latest.id, latest.captured_at, latest.content_type, latest.document.text

    def page_text_versions(self):
        for page, rows in self.captures.items():
            runs = [
                list(run) for _, run in groupby(rows, lambda row: row.document.text)
            ]
            for version, run in enumerate(runs, 1):
                replaced_at = (
                    runs[version][0].captured_at if version < len(runs) else None
                )
                capture_range = run[0].captured_at, run[-1].captured_at
                yield page, version, md5(run[0].document.text), len(
                    run
                ), *capture_range, replaced_at

    def stream_page_changes(self):
        for page, rows in self.captures.items():
            if len(texts := {row.document.text for row in rows}) > 1:
                yield page, len(texts), rows[0].captured_at, rows[-1].captured_at, md5(
                    rows[-1].document.text
                )

    def revisit_text_resolve(self):
        def get_digest(row):
            return plain.lower(plain.get_header(row.headers, "WARC-Payload-Digest"))

        responses = distinct(
            row
            for row in self.records
            if row.warc_type == "response" and row.payload is not None
        )
        by_id = group_by(responses, lambda row: row.record_id)
        by_digest = group_by(responses, get_digest)
        for row in distinct(row for row in self.records if row.warc_type == "revisit"):
            refers_to = plain.get_header(row.headers, "WARC-Refers-To")
            lookups = [
                ("record_id", refers_to and by_id[refers_to]),
                ("digest", get_digest(row) and by_digest[get_digest(row)]),
            ]
            matches = [
                (matched_by, *place(rows[0]), *plain.document(rows[0].payload)[1:3])
                for matched_by, rows in lookups
                if rows
            ]
            match = matches[0] if matches else ("none", None, None, None, None)
            yield *place(row), plain.record_id(row.target_uri, row.warc_date), *match

    # Text store

    def archive_store_load(self):
        stored = {row.id: row for row in self.table("text_store")}
        for key, row in (stored | self.fresh).items():
            action = (
                "kept"
                if key not in self.fresh
                else "updated" if key in stored else "inserted"
            )
            yield key, row.content_type, row.content, action

    def store_reconcile(self):
        stored = {row.id: row.content for row in self.table("text_store")}
        extracted = {key: row.content for key, row in self.fresh.items()}
        for key in stored | extracted:
            diff_type = (
                "missing"
                if key not in stored
                else "orphan" if key not in extracted else "changed"
            )
            if diff_type != "changed" or stored[key] != extracted[key]:
                yield key, diff_type, length(stored.get(key)), length(
                    extracted.get(key)
                )

    def store_error_retry(self):
        sources = {row.id: row for row in self.sound if row.warc_type != "request"}
        for row in self.table("text_store"):
            if (row.content_type or "").startswith("ERROR"):
                source = sources.get(row.id)
                outcome = (
                    "no_source"
                    if not source
                    else "still_failing" if source.status == "error" else "repaired"
                )
                result_row = source if outcome == "repaired" else row
                yield row.id, outcome, result_row.content_type, result_row.content
