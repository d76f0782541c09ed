"""Constants for the media (MIME) types that the library detects."""

OCTET_STREAM = "application/octet-stream"
PLAIN = "text/plain"
HTML = "text/html"
XHTML = "application/xhtml+xml"
XML = "application/xml"
RSS = "application/rss+xml"
PDF = "application/pdf"
RTF = "application/rtf"
MAIL = "message/rfc822"

GIF = "image/gif"
PNG = "image/png"
JPEG = "image/jpeg"
IMAGES = (GIF, PNG, JPEG)

GZIP = "application/gzip"
ZIP = "application/zip"
DOCX = "application/vnd.openxmlformats-officedocument.wordprocessingml.document"
XLSX = "application/vnd.openxmlformats-officedocument.spreadsheetml.sheet"
PPTX = "application/vnd.openxmlformats-officedocument.presentationml.presentation"
ODT = "application/vnd.oasis.opendocument.text"

COMPOUND = "application/x-ole-storage"
DOC = "application/msword"
XLS = "application/vnd.ms-excel"
