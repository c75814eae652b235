"""A plain-Python model of the rating-page rules, used to check the Spark
queries row by row.  It parses pages with the standard ``html.parser``."""

from __future__ import annotations

import html as htmllib
import re
from html.parser import HTMLParser

WIDTH = 21


class _FirstTable(HTMLParser):
    def __init__(self):
        super().__init__(convert_charrefs=False)
        self.depth = 0
        self.done = False
        self.rows: list[list[str]] = []
        self.row = None
        self.cell = None
        self.span = 1

    def handle_starttag(self, tag, attrs):
        if self.done:
            return
        if tag == "table":
            self.depth += 1
        elif self.depth and tag == "tr":
            self.row = []
        elif self.depth and tag in ("td", "th") and self.row is not None:
            self.cell = []
            span = dict(attrs).get("colspan") or "1"
            self.span = int(span) if span.isdigit() else 1

    def handle_endtag(self, tag):
        if self.done:
            return
        if tag == "table" and self.depth:
            self.depth -= 1
            self.done = True
        elif tag in ("td", "th") and self.cell is not None:
            text = "".join(self.cell).replace("&nbsp;", " ")
            text = htmllib.unescape(text).strip(" \t\n\r\f\v\xa0")
            self.row += [text or None] * max(self.span, 1)
            self.cell = None
        elif tag == "tr" and self.row is not None:
            self.rows.append(self.row)
            self.row = None

    def handle_data(self, data):
        if self.cell is not None:
            self.cell.append(data)

    def handle_entityref(self, name):
        if self.cell is not None:
            self.cell.append(f"&{name};")

    def handle_charref(self, name):
        if self.cell is not None:
            self.cell.append(f"&#{name};")


def table_rows(page_id, season, kind, html):
    p = _FirstTable()
    p.feed(html)
    out = []
    for i, row in enumerate(p.rows[1:], start=1):
        out.append((page_id, season, kind, i, row + [None] * (WIDTH - len(row))))
    return out


def sections(rows):
    out = []
    by_page = {}
    for r in rows:
        by_page.setdefault(r[0], []).append(r)
    for page, rs in by_page.items():
        team = None
        for page_id, season, kind, idx, c in sorted(rs, key=lambda r: r[3]):
            if c[2] is None:
                continue
            if kind == "gr":
                title = c[1] is not None and "Game Rating" in c[1]
            else:
                title = c[2] not in ("R", "L", "W")
            if title:
                m = re.match(r"^(.*) 2", c[0] or "", re.S)
                team = m.group(1) if m and m.group(1) != "" else None
                continue
            if c[1] is None or c[1] == "Opponent":
                continue
            out.append(dict(page_id=page_id, row_idx=idx, season=season, kind=kind,
                            team=team, week=c[0], opponent=c[1], result=c[2],
                            final_score=c[3], cells=c))
    return out


def clean(name, aliases, overrides=True):
    v = aliases.get(name, name) if name is not None else None
    if overrides:
        v = {"UL Monroe": "Louisiana Monroe", "UTSA": "UT San Antonio"}.get(v, v)
    return v


def week_label(code, season, team, max_week):
    if code == "C" and season >= 2009:
        return "14"
    if code == "C":
        return str(max_week[season])
    if code == "P":
        return "B"
    if code == "11" and season == 2020 and team in ("California", "UCLA"):
        return "12"
    if code == "0":
        return "1"
    return code


def first_number(text):
    if text is None:
        return None
    m = re.search(r"-?(\d+(?:,\d+)*(?:\.\d*)?|\.\d+)", text)
    return float(m.group(0).replace(",", "")) if m else None
