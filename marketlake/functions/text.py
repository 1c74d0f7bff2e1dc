"""Column expressions for text: whitespace, HTML entities, markup removal, UTF-8 repair.

Everything is a built-in Spark expression evaluated in the JVM.
Regular expressions are Java patterns (``(?U)`` turns on Unicode classes,
so ``\\s`` is the Unicode White_Space property, no-break spaces included).
"""

from __future__ import annotations

import html
import json
from collections.abc import Callable
from html.entities import html5

from pyspark.sql import Column
from pyspark.sql import functions as F

# Unicode White_Space runs (no-break space U+00A0 and ideographic space U+3000
# included, zero-width space U+200B not).
_WS_RUN = r"(?U)\s+"
_EDGE_WS = r"(?U)^\s+|\s+$"

# A markup tag: '<' followed by a letter, '/', '!' or '?', up to the next '>' outside quoted
# attribute values, or simply the next '>' if a quote is never closed.
TAG = r"""<[/!?a-zA-Z](?:[^>"']*+(?:(?:"[^"]*+"|'[^']*+')[^>"']*+)*+>|[^>]*>)"""

# Comments, scripts and style sheets, with their content.  One that is never closed runs to
# the end of the text (\z), which also keeps the scan linear; <script .../> has no content.
_BLOCKS = (
    r"(?is)<!--.*?(?:-->|\z)"
    r"|<(?:script|style)(?=[\s/])[^>]*/>"
    r"|<(script|style)(?=[\s/>])[^>]*>.*?(?:</\1(?=[\s/>])[^>]*>|\z)"
)
# Elements of filings that a reader never sees; they may hold one another.
_HIDDEN = r"(?:ix:hidden|xbrli:xbrl)(?=[\s/>])[^>]*"

# Paragraph start tag (<p> or <p attr...>, any case) and end tag.
_P_OPEN = r"(?i)<p(?:\s[^>]*)?>"
_P_CLOSE = r"(?i)</p\s*>"

# One well-formed UTF-8 sequence (in ISO-8859-1 character space), or a stray byte.
_UTF8_SEQ_OR_STRAY = (
    r"([\xC2-\xDF][\x80-\xBF]"
    r"|\xE0[\xA0-\xBF][\x80-\xBF]"
    r"|[\xE1-\xEC\xEE\xEF][\x80-\xBF]{2}"
    r"|\xED[\x80-\x9F][\x80-\xBF]"
    r"|\xF0[\x90-\xBF][\x80-\xBF]{2}"
    r"|[\xF1-\xF3][\x80-\xBF]{3}"
    r"|\xF4[\x80-\x8F][\x80-\xBF]{2})"
    r"|[\x80-\xFF]"
)


def once(c: Column, use: Callable[[Column], Column]) -> Column:
    """``use(c)``, with ``c`` computed once however often ``use`` refers to it."""
    return F.get(F.transform(F.array(c), use), F.lit(0))


def unicode_strip(c: Column) -> Column:
    """Strip leading and trailing Unicode White_Space."""
    return F.regexp_replace(c, _EDGE_WS, "")


def collapse_whitespace(c: Column) -> Column:
    """Replace each run of Unicode White_Space by one space and trim the ends."""
    return F.trim(F.regexp_replace(c, _WS_RUN, " "))


# What may be a character reference; a name may lack its semicolon.
_REFERENCE = r"&(?:#[0-9]+;?|#[xX][0-9a-fA-F]+;?|[^\t\n\f <&#;]{1,32};?)"


# Old names count without their semicolon, also at the start of a longer word.
_OLD_NAME = "^&(?:" + "|".join(sorted((n for n in html5 if not n.endswith(";")), key=len, reverse=True)) + ")"
# References to the control characters from 128 on mean those of Windows-1252.
_CONTROLS = "".join(map(chr, range(128, 160)))
_WINDOWS = "".join(html.unescape(f"&#{n};") for n in range(128, 160))


def _character(number: Column) -> Column:
    """The character that a number refers to; U+FFFD if there is none, nothing for unused code points."""
    high = number - 0x10000
    pair = 0xD800DC00 + F.floor(high / 1024) * 0x10000 + high % 1024
    units = F.when(number < 0x10000, F.lpad(F.hex(number), 4, "0")).otherwise(F.hex(pair))
    unused = (number.between(1, 31) & ~number.isin(9, 10, 12, 13)) | (number == 127) | number.between(0xFDD0, 0xFDEF) | (number % 0x10000 >= 0xFFFE)
    return (F.when(number.isNull() | (number == 0) | number.between(0xD800, 0xDFFF) | (number > 0x10FFFF), "\ufffd")
            .when(unused, "").otherwise(F.translate(F.decode(F.unhex(units), "UTF-16BE"), _CONTROLS, _WINDOWS)))


def _referred(reference: Column) -> Column:
    """What one character reference stands for; other text that looks like one stays."""
    names = F.from_json(F.lit(json.dumps({f"&{name}": text for name, text in html5.items()})), "map<string,string>")
    decimal = F.regexp_extract(reference, "^&#0*([0-9]{0,7});?$", 1)
    hexadecimal = F.regexp_extract(reference, "^&#[xX]0*([0-9a-fA-F]{0,6});?$", 1)
    number = F.when(reference.rlike("^&#[xX]"), F.conv(F.nullif(hexadecimal, F.lit("")), 16, 10)).otherwise(F.nullif(decimal, F.lit("")))
    old = F.regexp_extract(reference, _OLD_NAME, 0)
    named = F.coalesce(F.try_element_at(names, reference), F.concat(F.try_element_at(names, old), F.substr(reference, F.length(old) + 1)), reference)
    return F.when(reference.startswith("&#"), once(number.cast("long"), _character)).otherwise(named)


def decode_entities(c: Column) -> Column:
    """Decode HTML character references once, by the rules of HTML 5.

    References to the Windows-1252 range give its characters, invalid ones U+FFFD, and old
    names count without their semicolon.  NULL stays NULL.  Each different reference of a
    text is looked up once.
    """
    def decoded(text: Column, found: Column) -> Column:
        different = F.array_distinct(found)
        meanings = F.map_from_arrays(different, F.transform(different, _referred))
        after = once(meanings, lambda known: F.transform(found, lambda r: known[r]))
        pieces = F.zip_with(F.split(text, _REFERENCE), F.concat(after, F.array(F.lit(""))), lambda plain, r: F.concat(plain, r))
        return F.when(F.size(found) > 0, F.array_join(pieces, "")).otherwise(text)

    return once(c, lambda text: once(F.regexp_extract_all(text, F.lit(_REFERENCE), F.lit(0)), lambda found: decoded(text, found)))


def utf8_text(content: Column) -> Column:
    """Decode bytes as UTF-8, removing every invalid byte sequence.

    Valid input is reinterpreted without copying.  Otherwise each byte is mapped to
    one ISO-8859-1 character, well-formed sequences are kept and stray bytes dropped,
    and the result is re-encoded.  Genuine U+FFFD characters in the input stay.
    """
    as_is = content.cast("string")
    latin = F.decode(content, "ISO-8859-1")
    repaired = F.encode(F.regexp_replace(latin, _UTF8_SEQ_OR_STRAY, "$1"), "ISO-8859-1").cast("string")
    return F.when(F.is_valid_utf8(as_is), as_is).otherwise(repaired)


def _without_hidden(c: Column) -> Column:
    """Text outside hidden elements, which may be nested; an unclosed one runs to the end.

    The text is cut before each of their tags, and a count of open elements decides what stays.
    """
    def step(state: Column, piece: Column) -> Column:
        opened = piece.rlike(f"(?is)^<{_HIDDEN}>") & ~piece.rlike(f"(?is)^<{_HIDDEN}/>")
        depth = F.greatest(F.lit(0), state["depth"] + F.when(opened, 1).when(piece.rlike(f"(?is)^</{_HIDDEN}>"), -1).otherwise(0))
        return F.struct(depth.alias("depth"), F.when(depth == 0, F.concat(state["kept"], F.array(piece))).otherwise(state["kept"]).alias("kept"))

    def outside(text: Column) -> Column:
        pieces = F.split(text, f"(?is)(?=</?{_HIDDEN}>)")
        start = F.struct(F.lit(0).alias("depth"), F.array().cast("array<string>").alias("kept"))
        return F.when(text.rlike(f"(?is)<{_HIDDEN}>"), F.aggregate(pieces, start, step, lambda s: F.array_join(s["kept"], " "))).otherwise(text)

    return once(c, outside)


def visible_markup(raw: Column) -> Column:
    """Filing markup without comments and without script, style, ix:hidden and xbrli:xbrl elements."""
    return _without_hidden(F.regexp_replace(raw, _BLOCKS, " "))


def plain_text(markup: Column) -> Column:
    """Text of a piece of markup: tags become a space, references are decoded once, whitespace is collapsed."""
    return collapse_whitespace(decode_entities(F.regexp_replace(markup, TAG, " ")))


def filing_plain_text(raw: Column) -> Column:
    """Reduce filing HTML/SGML to plain text; header lines outside tags stay as text."""
    return plain_text(visible_markup(raw))


def paragraph_text(html: Column) -> Column:
    """Text of all ``<p>`` paragraphs of a page, one per line; NULL if none has text.

    A new ``<p>`` ends an unclosed one.  Script, style and comments never count.
    Inline tags vanish without a space, entities are decoded once, inner whitespace is
    kept and each paragraph is stripped.
    """
    body = F.regexp_replace(html, _BLOCKS, "")
    paras = once(F.split(body, _P_OPEN), lambda pieces: F.slice(pieces, 2, F.greatest(F.size(pieces) - 1, F.lit(0))))
    texts = F.transform(paras, lambda p: F.regexp_replace(F.element_at(F.split(p, _P_CLOSE, 2), 1), TAG, ""))
    texts = F.transform(texts, lambda text: unicode_strip(decode_entities(text)))
    joined = F.array_join(F.filter(texts, lambda t: F.length(t) > 0), "\n")
    return once(joined, lambda text: F.when(text != "", text))


def host_of(url: Column) -> Column:
    """Lower-cased host: the part between '://' and the next '/', '?' or '#'."""
    host = F.regexp_extract(url, r"://([^/?#]*)", 1)
    return F.when(F.instr(url, "://") > 0, F.lower(host))
