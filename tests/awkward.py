"""A whole data folder of awkward rows, all made up for the tests.

Every column draws from a few values chosen to cause trouble, so that nulls, blanks, junk, ties and
repeated keys meet in every combination.
"""

from __future__ import annotations

import random
from pathlib import Path

from pyspark.sql.types import (
    DateType,
    DecimalType,
    StringType,
    StructField,
    TimestampNTZType,
)

from quayside.sources.tables import SCHEMAS
from tests.builders import write_tables, make_zip_bytes

NULL_LIKE_VALUES = [None, "", "  ", "S/D", " nan "]
TEXTS = [
    *NULL_LIKE_VALUES,
    ' a, "b" ',
    "line\nbreak",
    "dos\r\nlines",
    "back\\slash\\",
    "\ttab",
    "ñandú 😀",
    "null",
]
DAYS = [
    "2024-02-29",
    "2024-03-02",
    "2024-12-31",
    "2025-03-03",
    "2025-03-09",
    "2025-04-18",
    "2026-06-30",
    "2026-08-31",
]
DATE_TEXTS = [
    *DAYS,
    *[
        "29/2/2024",
        " 01/03/2025 ",
        "8/3/2025 10:00",
        "2025-03-24 23:59:59",
        "25/08/2026",
        "1/9/2026",
        "3/1/2026",
    ],
    *[
        None,
        "",
        " ",
        "PENDIENTE",
        "31/02/2025",
        "2025-3-5",
        "5/3/25",
        "2025-03-05T10:00",
        "05/03/2025\n",
    ],
]
TIMES = [
    "2024-12-31 23:59:59.999999",
    "2025-01-01",
    "2025-04-01",
    "2025-04-01 00:00:00.000001",
    "2026-07-01",
]
AMOUNTS = [
    None,
    None,
    "0",
    "0.01",
    "-0.05",
    "100",
    "100",
    "24999",
    "24999.50",
    "25000",
    "99999999999.99",
]
REFERENCES = [
    *NULL_LIKE_VALUES,
    "LT25001",
    "lt25001",
    " LT25/001",
    "LT25002",
    "MNSI7",
    "mnsi7\t",
    " MNSI8",
]
REFERENCES += ["ALT9", "AC25/1", "/"]
GOODS = [*TEXTS, "ÁCIDO 5%", "ácido 5% ", " ÁCIDO 5%", "ACIDO 5%"]
GOODS += ["Bomba roja", "BOMBA ROJA", "BOMBA ROJAS", "OMBA ROJ", "AB", "X"]
VALUE_POOLS = {
    "branch": [
        None,
        " ",
        *["CORRESPONSALIAS"] * 4,
        " corresponsalias ",
        "CORRESPONSALIAS NORTE",
        "CIUDAD DE MÉXICO",
    ]
    + [
        "ciudad de méxico",
        "CIUDAD DE MEXICO",
        "AIFA ESTADO DE MEXICO",
        "VERACRUZ",
        "LAREDO",
    ],
    "reference": REFERENCES
    + [f"LT3{i}" for i in range(8)]
    + [f"MNS4{i}" for i in range(8)],
    "declaration_no": [
        *NULL_LIKE_VALUES,
        "25 240 5001094",
        " 25 240 5001094 ",
        "5001094",
        "24 5001095",
        "x12",
        "X12",
    ],
    "declaration_code": [None, "", "A1", "R1", "r1", " R1"],
    "operation_type": [
        None,
        "Importación",
        "IMPORTACIÓN",
        "IMPORTACION",
        "Exportación",
        "Importación/exportación",
    ],
    "client": [
        *NULL_LIKE_VALUES,
        "BRUNDEX SA",
        "BRUNDEX SA",
        " brundex sa ",
        "ORZIVA SA",
        "Grupo Quelvar",
        "ALL",
        "Ñu",
    ],
    "business_unit": [None, " general x", "DIRECCIÓN GENERAL"],
    "goods": GOODS,
    "description": [
        *NULL_LIKE_VALUES,
        "ÁCIDO 5%",
        "ácido 5%  ",
        " ÁCIDO 5%",
        "BOMBA ROJA",
        "BOMBA ROJO",
        "A",
        "ñandú 😀",
    ],
    "list_name": ["PRODUCTIVO", "NO PRODUCTIVO"],
    "invoice_series": [None, "", " cx", "C", "G"],
    "invoice_folio": [None, " ", *map(str, range(1, 25)), " 2 "],
    "prefix": [None, "c", "C ", "G"],
    "folio": [None, *range(1, 12)],
    "receivable_id": list(range(1, 130)),
    "invoice_id": list(range(1, 30)),
    "invoice_key": [
        *NULL_LIKE_VALUES,
        "C",
        "1",
        " c1",
        *[f"C{i}" for i in range(1, 12)],
        "G1",
        "G2",
    ],
    "invoice_no": [*NULL_LIKE_VALUES, "C1", " c2 ", "G1", "7", "Fx-77", " 4410 "],
    "containers": [None, " ", "A", "A,B", "A,B,", ","],
    "packaging": [
        None,
        "",
        "\t12 bultos\n",
        "2 CONTENEDORES 40HC (20 PALLETS)",
        "3\xa0contenedore 20 DC",
    ]
    + [
        "1 CONTENEDOR 40HC",
        "2 CONTENEDORES (9 BULTOS)",
        "99999999999 CONTENEDORES X",
        "2 CONTENEDORES A (B) C",
    ],
    "tariff_codes": [None, "", ",", "01", " 01 ,01", "01, 02,", "03,\t04"],
    "origin_country": [None, " ", "usa", "USA ", "DEU"],
    "master_waybill": [*NULL_LIKE_VALUES * 8, "LT30", "w1", " W1"],
    "delay_reason": [None, " otro ", "CLIMA", ""],
    "delay_party": [None, "CLIENTE", "AGENCIA", "cliente", "AUTORIDAD"],
    "vendor": [
        *NULL_LIKE_VALUES,
        "Tesoreria de la Federacion",
        "FLETES PEÑA",
        "fletes peña.",
        "FLETES PENA",
        "FLÉTES PEN",
    ]
    + ["--", "A", "B"],
    "concept": [
        None,
        "",
        *["MANIOBRAS"] * 4,
        " maniobras",
        "Impuestos al comercio exterior",
        "SERVICIOS CORRESPONSALES",
    ],
    "subtotal": [None, "0", "-5", "0.01", "0.03", *map(str, range(90, 110)), "5000"],
    "uuid": [
        *NULL_LIKE_VALUES,
        "ab-12",
        " AB-12 ",
        "CD-34",
        *[f"U{i}" for i in range(9)],
    ],
    "status": [None, "FACTURADA", "FACTURADA", " facturada ", "PROFORMA", "CANCELADA"],
    "credit_days": [None, 0, 6, 7, 30, -3],
    "amount": [
        *NULL_LIKE_VALUES,
        "None",
        "$ 100",
        "$\xa0100.005",
        "99.995",
        "100.00500000000000000001",
        "-.05",
        "0.015",
        "5.",
    ]
    + [".", "1.2.3", "1e2", "24,999.50", "9999999999999999.995", "+0.01"],
}
RULES = [
    ("goods", "%BOMBA%"),
    ("goods", "%bomba roja%"),
    ("goods", "ácido 5%"),
    ("operation_type", "export%"),
    ("goods", "_"),
    ("goods", "%\\"),
    ("goods", "line_break"),
    ("goods", ""),
    ("goods", "%A%O%"),
    ("client", "%"),
    ("goods", '%, "b"%'),
]
HEADERS = [
    None,
    "",
    "CONCAT",
    " CONCAT\n",
    "ID",
    "PEDIMENTO\nCOMPLETO",
    "REFERENCE\xa0/ TRAFICO",
    "MAWB",
    "HAWB / BL",
]
HEADERS += [
    "ETA",
    "ESTATUS",
    "sucursal",
    "SUCURSAL",
    "Mercancia",
    "MERCANCÍA",
    "IMPUTABLE A",
    "a.b`c",
    "source_file",
]
CELLS = [
    None,
    "",
    " ",
    "k1",
    "\tK1 ",
    "K2",
    "K3",
    "a||b",
    "5/3/2025",
    "2025-03-09",
    'x,"y"\r\nz',
]
PAGES = [
    None,
    "",
    "PEDIMENTO:\xa025 240 5001094",
    " 12\nADUANA: 240 patente:7003",
    "ENTRADA:",
    "03/03/2025 PREPAGO: 01/01/2025",
]
PAGES += [
    "FECHA DE PAGO: 09/03/2025",
    "IMPORTE PAGADO: $ 25,000.00",
    "1 30169301 00 USA",
    "Ácido 5%  \r\n2 30169302 1",
]
BILLS = [
    "",
    b"\xff\xfe",
    "PROVEEDOR:\n FLETES \nPAGO 31/02/2025",
    "proveedor:",
    "PAGO\n09/03/2025\n001 30104501 1\n Gasa\n",
]
MEMBER_NAMES = [
    "x/",
    "lt25002_a.PDF",
    "ab-12.pdf",
    "fx-77.pdf",
    "Fx-77 ñ.pdf",
    "A44100.pdf",
    "MNSI7.xml",
    "S/D.pdf",
    "U1.pdf",
]


def write_edge_case_tables(folder: Path, seed: int = 7) -> str:
    """Write all tables. The rows are deterministic for a given seed."""
    rng = random.Random(seed)
    balance_rng = random.Random(seed + 1)
    row_counts = {
        "operations": 300,
        "entry_references": 60,
        "payments": 200,
        "invoices": 25,
        "invoice_stamps": 30,
    }
    row_counts |= {"receivables": 120, "portal_invoices": 120, "goods_catalog": 20}
    tables = {
        name: [_generate_row(name, rng) for _ in range(count)]
        for name, count in row_counts.items()
    }
    tables["operations"] += [
        _generate_row("operations", rng) | {"reference": f"VZ{i}"} for i in range(40)
    ]
    return write_tables(
        folder,
        **tables,
        label_rules=_generate_rules(rng),
        tracking_rows=_generate_tracking_rows(rng),
        declaration_pages=_generate_pages(rng),
        invoice_archives=_generate_archives(rng),
        balance_changes=[
            _generate_row("balance_changes", balance_rng) for _ in range(400)
        ],
    )


def _generate_row(table: str, rng: random.Random) -> dict:
    pools_by_type = {
        StringType: TEXTS,
        DateType: [None, *DAYS],
        TimestampNTZType: TIMES,
        DecimalType: AMOUNTS,
    }
    fields = list(SCHEMAS[table])
    if fields[0].name.endswith("_id") and table != "invoice_stamps":
        del fields[0]

    def get_value_pool(field: StructField) -> list:
        if field.name.endswith("_date") and isinstance(field.dataType, StringType):
            return DATE_TEXTS
        return VALUE_POOLS.get(field.name) or pools_by_type[type(field.dataType)]

    return {field.name: rng.choice(get_value_pool(field)) for field in fields}


def _generate_rules(rng: random.Random):
    for rule_set in (
        "goods_class",
        "partner_class",
        "family",
        "business_line",
        "draft",
    ):
        for priority, (field, pattern) in enumerate(rng.sample(RULES, 8), start=-2):
            label = rng.choice(["PRODUCTIVO", "NO PRODUCTIVO", "Línea a/b", ""])
            yield {
                "rule_set": rule_set,
                "priority": priority,
                "field": field,
                "pattern": pattern,
                "label": label,
            }


def _generate_tracking_rows(rng: random.Random):
    file_names = [f"mesa {i}.xlsx" for i in range(9)] + [
        "_a@b+c%.xlsx",
        "CONSOLIDADO.xlsx",
        "old.XLSX",
    ]
    for file_name in file_names:
        modified_at = rng.choice(TIMES)
        for sheet_name in rng.sample(
            ["Track and Trace", "T&T No Productivo", "Notas"], 2
        ):
            for row_no in sorted(rng.sample(range(14), rng.choice([2, 13, 13, 14]))):
                cells = (
                    rng.sample(HEADERS, 12)
                    if row_no == 1
                    else rng.choices(CELLS, k=rng.randrange(15))
                )
                yield {
                    "file_name": file_name,
                    "modified_at": modified_at,
                    "sheet": sheet_name,
                    "row_no": row_no,
                    "cells": cells,
                }


def _generate_pages(rng: random.Random):
    file_names = [
        "LT25001.pdf",
        "LT25001 [2].pdf",
        "lt25002.PDF",
        "copia.pdf.pdf",
        "_LT30+.pdf",
        "LT31.pdf.part",
        "MNSI7.pdf",
    ]
    for file_name in file_names + [f"LT3{i}_a.pdf" for i in range(2, 7)]:
        for page_no in rng.sample(range(1, 13), rng.randrange(1, 12)):
            yield {
                "file_name": file_name,
                "page_no": page_no,
                "text": rng.choice(PAGES),
            }


def _generate_archives(rng: random.Random):
    for i in range(8):
        content = make_zip_bytes(
            {name: rng.choice(BILLS) for name in rng.sample(MEMBER_NAMES, 3)}
        )
        yield {"archive_name": f"{i}.zip", "content": content}
    yield {"archive_name": "cut.zip", "content": content[:-30]}
    yield {"archive_name": "empty.zip", "content": b""}
    yield {"archive_name": "0.ZIP", "content": content}
