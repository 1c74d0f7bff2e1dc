"""RSS item parsing.

Item blocks are cut out of a feed document with a JVM regular expression; only the
parse of one block (and the well-formedness test of a whole document) runs in Python,
batched over Arrow.  The parser is expat without namespace processing, so it accepts
exactly well-formed XML 1.0.
"""

from __future__ import annotations

from collections.abc import Callable
from xml.parsers import expat

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_type

# A complete <item>...</item> block; a cut-off trailing item is not one.
ITEM_BLOCK = r"(?s)<item(?:\s[^>]*)?>.*?</item\s*>"

# Texts whose results are gathered before they are turned into Arrow values.
TEXTS_AT_ONCE = 256

ITEM_FIELDS = T.StructType(
    [
        T.StructField("ok", T.BooleanType()),
        T.StructField("title", T.StringType()),
        T.StructField("link", T.StringType()),
        T.StructField("id", T.StringType()),
        T.StructField("published", T.StringType()),
        T.StructField("description", T.StringType()),
        T.StructField("source_title", T.StringType()),
        T.StructField("source_href", T.StringType()),
    ]
)

# RSS child element -> output field.
_CHILDREN = {
    "title": "title",
    "link": "link",
    "guid": "id",
    "pubDate": "published",
    "description": "description",
    "source": "source_title",
}


def _parse_item(block: str | None) -> dict:
    """Text of the item's direct children; ok=False when the block is not well-formed."""
    empty = {f.name: None for f in ITEM_FIELDS.fields}
    if block is None:
        return {**empty, "ok": False}
    found: dict[str, str | None] = {}
    state = {"depth": 0, "field": None, "buf": []}

    def start(name, attrs):
        state["depth"] += 1
        if state["depth"] == 2:
            field = _CHILDREN.get(name)
            if field is not None and field not in found:
                state["field"] = field
                state["buf"] = []
                if field == "source_title":
                    found["source_href"] = attrs.get("url")
            else:
                state["field"] = None

    def end(name):
        if state["depth"] == 2 and state["field"] is not None:
            found[state["field"]] = "".join(state["buf"])
            state["field"] = None
        state["depth"] -= 1

    def chars(data):
        if state["field"] is not None:
            state["buf"].append(data)

    parser = expat.ParserCreate()
    parser.StartElementHandler = start
    parser.EndElementHandler = end
    parser.CharacterDataHandler = chars
    try:
        parser.Parse(block, True)
    except expat.ExpatError:
        return {**empty, "ok": False}
    return {**empty, **found, "ok": True}


def _well_formed(doc: str | None) -> bool | None:
    if doc is None:
        return None
    parser = expat.ParserCreate()
    try:
        parser.Parse(doc, True)
    except expat.ExpatError:
        return False
    return True


def _one_by_one(parse: Callable[[str | None], object], texts: pa.Array, kind: pa.DataType) -> pa.Array:
    """What ``parse`` makes of each text; only a few texts at a time are Python objects."""
    parts = [pa.array([parse(t.as_py()) for t in texts[at:at + TEXTS_AT_ONCE]], kind) for at in range(0, len(texts), TEXTS_AT_ONCE)]
    return pa.concat_arrays(parts) if parts else pa.array([], kind)


@F.arrow_udf(ITEM_FIELDS)
def _parse_items(blocks: pa.Array) -> pa.Array:
    return _one_by_one(_parse_item, blocks, to_arrow_type(ITEM_FIELDS))


# Parse RSS item blocks into their raw fields (CDATA unwrapped, entities decoded).
# Marked non-deterministic so the optimizer evaluates it once, where it is written,
# instead of copying it into filters pushed below a shuffle.
parse_item = _parse_items.asNondeterministic()


@F.arrow_udf(T.BooleanType())
def xml_well_formed(docs: pa.Array) -> pa.Array:
    """True when the whole text is well-formed XML 1.0; NULL for NULL input."""
    return _one_by_one(_well_formed, docs, pa.bool_())


def item_blocks(xml: Column) -> Column:
    """Complete item blocks of a feed document, in document order."""
    return F.regexp_extract_all(xml, F.lit(ITEM_BLOCK), 0)
