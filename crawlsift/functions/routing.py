"""Routing of media types to the three extraction outputs."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from crawlsift import media
from crawlsift.functions.base import column_function

HTML_KIND = "html"
PLAINTEXT_KIND = "plaintext"
OTHERS_KIND = "others"
KINDS = (HTML_KIND, PLAINTEXT_KIND, OTHERS_KIND)

# Media types routed to the html output.
MARKUP_TYPES = (media.HTML, media.XHTML, media.XML, media.RSS)


@column_function
def kinds_of(content_type: Column) -> Column:
    """Return the output kinds for a content type string, which may include parameters or multiple types.

    The checks are independent, case-sensitive substring matches, so a row can be routed to both html and
    plaintext. Rows that match neither, or have a null type, are routed to others.
    """
    is_markup = content_type.rlike(
        "|".join(rf"\Q{media_type}\E" for media_type in MARKUP_TYPES)
    )
    is_plain = content_type.contains(media.PLAIN)
    return (
        F.when(is_markup & is_plain, F.lit([HTML_KIND, PLAINTEXT_KIND]))
        .when(is_markup, F.lit([HTML_KIND]))
        .when(is_plain, F.lit([PLAINTEXT_KIND]))
        .otherwise(F.lit([OTHERS_KIND]))
    )


@column_function
def kind_of(detected_type: Column) -> Column:
    """Return the single output kind for a detected media type (without parameters), or null for null input."""
    return (
        F.when(detected_type.isin(*MARKUP_TYPES), HTML_KIND)
        .when(detected_type == media.PLAIN, PLAINTEXT_KIND)
        .when(detected_type.isNotNull(), OTHERS_KIND)
    )
