"""Rows of the first HTML table of stored pages, parsed JVM-side.

Regular expressions cut the first ``<table>`` into ``<tr>`` rows and each
row into ``<td>``/``<th>`` cells; higher-order functions repeat a cell
``colspan`` times, strip inner tags, decode character entities, trim white
space and pad short rows.  Each page is handled inside the task that reads
it.  Numeric references (``&#233;``, ``&#xE9;``) decode through their code
point; named ones use the HTML 4 entity table of the Python standard
library, except that ``&nbsp;`` reads as a plain space.
"""

from __future__ import annotations

from html.entities import name2codepoint

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ROW_WIDTH = 21

_FIRST_TABLE = r"(?is)<table\b[^>]*>(.*?)</table>"
_ROW = r"(?is)<tr\b[^>]*>(.*?)</tr>"
_CELL_ATTRS = r"(?is)<t[dh]\b([^>]*)>.*?</t[dh]>"
_CELL_INNER = r"(?is)<t[dh]\b[^>]*>(.*?)</t[dh]>"
_TOKENS = r"&#[0-9]+;|&#[xX][0-9a-fA-F]+;|&[a-zA-Z][a-zA-Z0-9]*;|[^&]+|&"
_EDGE_SPACE = " \t\n\r\f\x0b\xa0"


def entity_table() -> dict[str, str]:
    """Named entity -> character, from the standard HTML 4 table."""
    table = {name: chr(cp) for name, cp in name2codepoint.items()}
    table["apos"] = "'"
    table["nbsp"] = " "
    return table


def _entity_map() -> Column:
    pairs = []
    for name, char in sorted(entity_table().items()):
        pairs += [F.lit(name), F.lit(char)]
    return F.create_map(*pairs)


def _decode_token(t: Column, entities: Column) -> Column:
    num = F.regexp_extract(t, r"^&#([0-9]+);$", 1)
    hexa = F.regexp_extract(t, r"^&#[xX]([0-9a-fA-F]+);$", 1)
    name = F.regexp_extract(t, r"^&([a-zA-Z][a-zA-Z0-9]*);$", 1)
    cp = (F.when(num != "", num.try_cast("int"))
          .when(hexa != "", F.conv(hexa, 16, 10).try_cast("int")))
    by_code = F.when(cp.between(1, 1114111),
                     F.decode(F.unhex(F.lpad(F.hex(cp), 8, "0")), "UTF-32"))
    by_name = F.when(name != "", F.try_element_at(entities, name))
    return F.coalesce(by_code, by_name, t)


def decode_entities(text: Column) -> Column:
    """Replace character entities in a text column by their characters."""
    entities = _entity_map()
    tokens = F.regexp_extract_all(text, F.lit(_TOKENS), 0)
    return F.array_join(F.transform(tokens, lambda t: _decode_token(t, entities)), "")


def cell_text(inner: Column) -> Column:
    """Tag-free, entity-decoded, trimmed cell text; NULL when empty.

    Most cells hold neither tags nor entities and skip those steps.
    """
    plain = F.when(inner.contains("<"), F.regexp_replace(inner, r"<[^>]*>", "")
                   ).otherwise(inner)
    decoded = F.when(plain.contains("&"), decode_entities(plain)).otherwise(plain)
    return F.nullif(F.trim(decoded, F.lit(_EDGE_SPACE)), F.lit(""))


def _span(attrs: Column) -> Column:
    found = F.regexp_extract(attrs, r"(?i)\bcolspan\s*=\s*[\"']?([0-9]+)", 1)
    return F.when(attrs.contains("colspan") | attrs.contains("COLSPAN"),
                  F.greatest(F.coalesce(found.try_cast("int"), F.lit(1)), F.lit(1))
                  ).otherwise(F.lit(1))


def row_cells(row: Column) -> Column:
    """Texts of a row's cells in order, a ``colspan`` cell repeated.

    One pass collects the cells' attributes and one their contents; the
    two arrays are aligned cell by cell.
    """
    attrs = F.regexp_extract_all(row, F.lit(_CELL_ATTRS), 1)
    inner = F.regexp_extract_all(row, F.lit(_CELL_INNER), 1)
    cells = F.zip_with(attrs, inner,
                       lambda a, t: F.array_repeat(cell_text(t), _span(a)))
    return F.flatten(cells)


def html_table_rows(pages: DataFrame, keep=("page_id", "season", "kind"),
                    width: int = ROW_WIDTH) -> DataFrame:
    """One row per ``<tr>`` of each page's first table after its header.

    ``row_idx`` counts rows from 1 in document order; ``cells`` holds the
    cell texts padded with NULLs to ``width``.

    Pages arrive a few per file split, so the raw rows are hash-partitioned
    by page before their cells are parsed: the parsing spreads over all
    cores, and later per-page windows reuse this partitioning.
    """
    table = F.regexp_extract("html", _FIRST_TABLE, 1)
    rows = F.regexp_extract_all(table, F.lit(_ROW), 0)
    exploded = (pages.select(*keep, F.posexplode(rows).alias("pos", "tr"))
                .where(F.col("pos") >= 1)
                .repartition("page_id"))
    cells = row_cells(F.col("tr"))
    padded = F.concat(
        cells,
        F.array_repeat(F.lit(None).cast("string"),
                       F.greatest(F.lit(width) - F.size(cells), F.lit(0))))
    return exploded.select(*keep, F.col("pos").cast("int").alias("row_idx"),
                           padded.alias("cells"))
