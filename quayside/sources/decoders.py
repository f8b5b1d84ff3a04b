"""Decoders that parse file contents into rows.

A decoder takes one file's bytes and yields dictionaries. Spark distributes the files across tasks and
passes them in Arrow batches, either as bytes or as a storage location to read from.
"""

from __future__ import annotations

import csv
import io
import sys
import zipfile
from collections.abc import Callable, Iterable, Iterator
from functools import cache
from typing import BinaryIO

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from quayside.sources.storage import StorageRoot, StorageError

# Pickle these functions by value, so that executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

Decoder = Callable[[bytes], Iterable[dict]] | Callable[[BinaryIO], Iterable[dict]]
PageDecoder = Callable[[bytes], Iterable[str | None]]

ROWS_PER_BATCH = 10_000
CHARACTERS_PER_BATCH = 16 << 20
EMPTY_FILE = "empty file"
PAGE_BREAK = "\f"


def decode_files(
    files: DataFrame, decoder: Decoder, schema_ddl: str, seeking: bool = False
) -> DataFrame:
    """Replace each file's ``content`` with the rows that ``decoder`` yields, typed by ``schema_ddl``.

    With ``seeking``, the decoder receives a seekable file object, so the file need not fit in memory. If
    decoding fails, the file's last row has the reason in ``error``. Out-of-memory and storage errors do
    not indicate a corrupt file, so they fail the task instead.
    """
    schema = StructType(
        [
            *files.drop("content").schema,
            *StructType.fromDDL(f"{schema_ddl}, error string"),
        ]
    )
    arrow_schema = to_arrow_schema(schema)

    def decode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = []
        char_count = 0
        get_root = cache(StorageRoot)
        input_files = (file for batch in batches for file in batch.to_pylist())
        for row in (
            row
            for file in input_files
            for row in _decoded(file, decoder, seeking, get_root)
        ):
            rows.append(row)
            char_count += len(row.get("text") or "")
            if len(rows) >= ROWS_PER_BATCH or char_count >= CHARACTERS_PER_BATCH:
                yield pa.RecordBatch.from_pylist(rows, arrow_schema)
                rows, char_count = [], 0
        yield pa.RecordBatch.from_pylist(rows, arrow_schema)

    return files.mapInArrow(decode_batches, schema)


def csv_records(content: bytes) -> Iterator[dict]:
    """Yield the zero-based ``row_no`` and the ``cells`` of each record in a UTF-8 CSV file, including empty ones."""
    text = content.decode("utf-8-sig")
    csv.field_size_limit(max(csv.field_size_limit(), len(text)))
    for row_no, cells in enumerate(csv.reader(io.StringIO(text, newline=""))):
        yield {"row_no": row_no, "cells": cells}


def text_pages(content: bytes) -> list[str]:
    """Split a UTF-8 document into pages on form feeds."""
    return content.decode("utf-8").split(PAGE_BREAK)


def plain_text(content: bytes) -> list[str]:
    """Decode a UTF-8 document as a single page."""
    return [content.decode("utf-8")]


def whole_document(page_decoder: PageDecoder, content: bytes) -> Iterator[dict]:
    """Yield one row with the document's ``page_count`` and ``text``, joining pages with newlines."""
    pages = [page or "" for page in page_decoder(content)]
    yield {"page_count": len(pages), "text": "\n".join(pages)}


def zip_members(page_decoder: PageDecoder | None, file: BinaryIO) -> Iterator[dict]:
    """Yield one row per ZIP member. If ``page_decoder`` is given, include the ``text`` of readable ``.pdf`` members."""
    with zipfile.ZipFile(file) as archive:
        for member_no, member in enumerate(archive.infolist(), start=1):
            is_pdf = member.filename.lower().endswith(".pdf")
            yield {
                "member_no": member_no,
                "member_name": member.filename,
                "size_bytes": member.file_size,
                "is_pdf": is_pdf,
                "text": (
                    _extract_member_text(archive, member, page_decoder)
                    if is_pdf and page_decoder
                    else None
                ),
            }


def _decoded(
    file: dict, decoder: Decoder, seeking: bool, get_root: Callable[[str], StorageRoot]
) -> Iterator[dict]:
    content = file.pop("content")
    try:
        is_location = isinstance(content, dict)
        with (
            get_root(content["root"]).open(content["path"])
            if is_location
            else io.BytesIO(content)
        ) as stream:
            size = stream.seek(0, io.SEEK_END)
            stream.seek(0)
            rows = (
                decoder(stream if seeking else stream.read())
                if size
                else [{"error": EMPTY_FILE}]
            )
            yield from (file | row for row in rows)
    except (MemoryError, StorageError):
        raise
    except Exception as error:
        yield file | {"error": f"{type(error).__name__}: {error}"}


def _extract_member_text(
    archive: zipfile.ZipFile, member: zipfile.ZipInfo, page_decoder: PageDecoder
) -> str | None:
    try:
        return next(whole_document(page_decoder, archive.read(member)))["text"]
    except (MemoryError, StorageError):
        raise
    except Exception:
        # A corrupt, encrypted or undecodable member should not fail the rest of the archive.
        return None
