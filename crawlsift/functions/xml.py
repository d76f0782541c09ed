"""Text extraction from XML documents and feeds."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from crawlsift.functions.base import column_function
from crawlsift.functions.text import code_point_to_char

_TOKEN = r"""(?sx)
      [^<&]++
    | & [^;]*+ ;
    | <!\[CDATA\[ .*? ]]>
    | <!-- .*? -->
    | <\? .*? \?>
    | < (?: [^>"']++ | "[^"]*+" | '[^']*+' )*+ >
"""
_CDATA_START, _CDATA_END = "<![CDATA[", "]]>"
# Predefined XML entities.
_ENTITIES = {"&lt;": "<", "&gt;": ">", "&amp;": "&", "&quot;": '"', "&apos;": "'"}


def _decode_token(token: Column) -> Column:
    def strip_delimiters(prefix: str, suffix: str) -> Column:
        return F.substr(
            token, F.lit(len(prefix) + 1), F.length(token) - len(prefix + suffix)
        )

    text = (
        F.when(~token.startswith("<") & ~token.startswith("&"), token)
        .when(
            token.startswith(_CDATA_START), strip_delimiters(_CDATA_START, _CDATA_END)
        )
        .when(token.startswith("<!") | token.startswith("<?"), "")
        .when(token.startswith("<"), " ")
        .when(
            token.startswith("&#x"),
            code_point_to_char(
                F.conv(strip_delimiters("&#x", ";"), 16, 10).cast("int")
            ),
        )
        .when(
            token.startswith("&#"),
            code_point_to_char(strip_delimiters("&#", ";").cast("int")),
        )
    )
    for entity, character in _ENTITIES.items():
        text = text.when(token == entity, character)
    return text


@column_function
def character_data(markup: Column) -> Column:
    """Extract all character data from well-formed XML without a doctype, replacing each tag with a space.

    References are decoded once, CDATA is preserved verbatim, and entities that are not predefined are dropped.
    """
    tokens = F.regexp_extract_all(
        F.regexp_replace(markup, r"\r\n?", "\n"), F.lit(_TOKEN), 0
    )
    return F.array_join(F.transform(tokens, _decode_token), "")
