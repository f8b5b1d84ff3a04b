"""Read the cells of an ``.xlsx`` workbook as strings, using the standard library.

A workbook is a ZIP archive of XML parts (ECMA-376). Only values are read: formulas return their cached
result, date-formatted numbers return ISO strings, and other numbers their shortest decimal representation.
"""

from __future__ import annotations

import io
import posixpath
import re
import sys
import zipfile
import zlib
from collections.abc import Iterator
from datetime import datetime, timedelta
from decimal import Decimal
from functools import cache, reduce
from xml.etree import ElementTree
from xml.etree.ElementTree import Element

from pyspark import cloudpickle

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Built-in number format IDs for dates. IDs from 27 up are for East Asian and Thai calendars.
DATE_FORMAT_IDS = set(
    "14 15 16 17 22 27 28 29 30 31 34 35 36 50 51 52 53 54 55 56 57 58 71 72 73 74 77 81".split()
)


def workbook_rows(content: bytes) -> Iterator[dict]:
    """Yield ``sheet``, zero-based ``row_no`` and positional ``cells`` for each stored row of each sheet.

    An empty sheet yields one empty row. A malformed sheet ends with an ``error`` record.
    """
    with zipfile.ZipFile(io.BytesIO(content)) as archive:
        workbook = _Workbook(archive)
        for sheet_name, part_path in workbook.sheets.items():
            row_no = -1
            try:
                for _, element in ElementTree.iterparse(archive.open(part_path)):
                    if element.tag.endswith("}row"):
                        row_no = int(element.get("r", row_no + 2)) - 1
                        yield {
                            "sheet": sheet_name,
                            "row_no": row_no,
                            "cells": workbook.cells(element),
                        }
                        element.clear()
            except (
                ElementTree.ParseError,
                zipfile.BadZipFile,
                zlib.error,
                LookupError,
                ValueError,
            ) as error:
                yield {"sheet": sheet_name, "error": f"{type(error).__name__}: {error}"}
            if row_no < 0:
                yield {"sheet": sheet_name, "row_no": 0, "cells": []}


class _Workbook:
    """Workbook-level metadata: sheet names, shared strings, date styles and the date epoch."""

    def __init__(self, archive: zipfile.ZipFile):
        def read_part(name: str) -> Element:
            return (
                ElementTree.fromstring(archive.read(name))
                if name in archive.namelist()
                else Element("absent")
            )

        workbook = ElementTree.fromstring(archive.read("xl/workbook.xml"))
        styles = read_part("xl/styles.xml")
        targets = {
            rel.get("Id"): rel.get("Target")
            for rel in read_part("xl/_rels/workbook.xml.rels")
        }
        self.sheets = {
            sheet.get("name"): posixpath.join("/xl", targets[rel_id]).lstrip("/")
            for sheet in workbook.iterfind("{*}sheets/{*}sheet")
            for attribute, rel_id in sheet.items()
            if attribute.endswith("}id")
        }
        self._texts = [
            _extract_text(item, _namespace(item))
            for item in read_part("xl/sharedStrings.xml")
        ]
        custom_formats = {
            item.get("numFmtId"): item.get("formatCode")
            for item in styles.iterfind("{*}numFmts/{*}numFmt")
        }
        date_formats = DATE_FORMAT_IDS | {
            format_id
            for format_id, code in custom_formats.items()
            if _is_date_format(code)
        }
        cell_styles = enumerate(styles.iterfind("{*}cellXfs/{*}xf"))
        self._date_styles = {
            str(index)
            for index, style in cell_styles
            if style.get("numFmtId") in date_formats
        }
        uses_1904_epoch = any(
            item.get("date1904") in ("1", "true")
            for item in workbook.iterfind("{*}workbookPr")
        )
        self._day_zero = (
            datetime(1904, 1, 1) if uses_1904_epoch else datetime(1899, 12, 30)
        )
        # Both date systems end with the year 9999. Larger values are not dates, regardless of their format.
        self._last_second = (datetime.max - self._day_zero) // timedelta(seconds=1)
        self._column_no = cache(_column_no)

    def cells(self, row: Element) -> list[str | None]:
        """Return a row's values, with ``None`` for omitted cells."""
        values: list[str | None] = []
        namespace = _namespace(row)
        value_tag = f"{namespace}v"
        inline_tag = f"{namespace}is"
        for cell in row.findall(f"{namespace}c"):
            if (
                skipped := self._column_no(cell.get("r", "").rstrip("0123456789"))
                - 1
                - len(values)
            ):
                values += [None] * skipped
            inline = cell.find(inline_tag)
            values.append(
                self._value(cell, cell.findtext(value_tag))
                if inline is None
                else _extract_text(inline, namespace)
            )
        return values

    def _value(self, cell: Element, value: str | None) -> str | None:
        cell_type = cell.get("t", "n")
        if not value or cell_type == "e":
            return None
        if cell_type == "s":
            return self._texts[int(value)]
        if cell_type == "b":
            return "FALSE" if value in ("0", "false") else "TRUE"
        if cell_type != "n":
            return value
        if (
            cell.get("s", "0") in self._date_styles
            and 0 <= float(value) < self._last_second // 86_400 + 1
        ):
            # Excel's 1900 date system incorrectly treats 1900 as a leap year.
            days = float(value) + (self._day_zero.year < 1900 and float(value) < 60)
            timestamp = self._day_zero + timedelta(
                seconds=min(round(days * 86_400), self._last_second)
            )
            return timestamp.isoformat(" ").removesuffix(" 00:00:00")
        return f"{Decimal(repr(float(value))).normalize():f}"


def _namespace(element: Element) -> str:
    """Return an element's ``{namespace}`` prefix. Searching by qualified tag is much faster than using ``{*}``."""
    return element.tag[: element.tag.find("}") + 1]


def _column_no(letters: str) -> int:
    return reduce(lambda acc, letter: acc * 26 + ord(letter) - ord("A") + 1, letters, 0)


def _extract_text(item: Element, namespace: str) -> str:
    """Extract plain or rich text, decoding control character escapes such as ``_x000D_``."""
    tag = f"{namespace}t"
    if len(item) != 1 or (text := item.findtext(tag)) is None:
        text = "".join(
            node.text or ""
            for run in (item, *item.findall(f"{namespace}r"))
            for node in run.findall(tag)
        )
    return (
        re.sub(r"_x(00[0-9A-Fa-f]{2})_", lambda match: chr(int(match[1], 16)), text)
        if "_x" in text
        else text
    )


def _is_date_format(format_code: str) -> bool:
    """Check whether a number format has a day, month or year token outside quoted, bracketed and escaped text.

    An ``m`` means minutes if it follows hours or precedes seconds, and month otherwise.
    """
    tokens = re.sub(
        r'"[^"]*"|\[(?![hs]+])[^\]]*]|[\\_*].|am/pm', "", format_code.lower()
    )
    return bool(
        re.search("[dmy]", re.sub(r"h[^a-z]*mm?(?!m)|(?<!m)mm?[^a-z]*s", "", tokens))
    )
