"""Rate workbooks of different layouts, written by the test itself, as one table of typed rates."""

import io
import os
import zipfile
from xml.sax.saxutils import escape

import pytest
from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException

from freightlens.operators.cleaning import conform_rate_sheets
from freightlens.plans.rate_books import ingest_rate_workbooks

_NS = 'xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main"'
_REL = "http://schemas.openxmlformats.org/officeDocument/2006/relationships"
HEADINGS = ["INDEXADOR", "ORIGEM", "PORTO DE DESTINO", "PRECO FINAL (USD)", "TRANSIT TIME", "FREE TIME", "DTHC", "ROW_NO"]


def write_workbook(folder, carrier, name, rows):
    """A workbook of text cells; None leaves a cell out."""
    sheet = "".join(
        f'<row r="{r}">'
        + "".join(
            f'<c r="{chr(64 + c)}{r}" t="inlineStr"><is><t xml:space="preserve">{escape(text)}</t></is></c>'
            for c, text in enumerate(row, 1) if text is not None
        )
        + "</row>"
        for r, row in enumerate(rows, 1)
    )
    os.makedirs(f"{folder}/{carrier}", exist_ok=True)
    data = io.BytesIO()
    with zipfile.ZipFile(data, "w") as book:
        book.writestr("xl/workbook.xml", f'<workbook {_NS} xmlns:r="{_REL}"><sheets><sheet name="A" sheetId="1" r:id="r1"/></sheets></workbook>')
        book.writestr("xl/_rels/workbook.xml.rels", '<Relationships xmlns="http://schemas.openxmlformats.org/package/2006/relationships">'
                      '<Relationship Id="r1" Target="worksheets/a.xml"/></Relationships>')  # fmt: skip
        book.writestr("xl/worksheets/a.xml", f"<worksheet {_NS}><sheetData>{sheet}</sheetData></worksheet>")
    with open(f"{folder}/{carrier}/{name}.xlsx", "wb") as file:
        file.write(data.getvalue())


RATES = [
    ["12.0", "Santos", "Oslo", "1.234,50", "24", "7 dias", "EUR 180", "1"], [" 7 ", "Suape", "Genoa", "n/a", None, "21.0", None, "2"],
    [" ", "Suape", "Genoa", "900", "x", None, "150 USD", "3"], ["9", None, None, "1,234.00", "30 days", "14", "R$ 900", "4"],
    ["12", "Santos", "Oslo", None, "24", "7", "n/a", "5"],
]


def test_layouts_give_the_rates_of_one_sheet(spark, scratch_dir):
    write_workbook(scratch_dir, "cma", "a", [HEADINGS, *RATES[:2]])
    turned = [2, 0, 3, 7, 1, 4, 6, 5]
    spelled = ["porto  de\tdestino", " Indexador", "PREÇO FINAL (usd) ", "Row No", "Orígem", "Tempo de Transporte", "Dthc", "free time"]
    rows = [["note", *(row[i] for i in turned), "99"] for row in RATES[2:4]]
    write_workbook(scratch_dir, "cma", "b", [["Obs.", *spelled, "INDEXADOR"], *rows, [None] * 9])
    write_workbook(scratch_dir, "zim", "a", [[*HEADINGS[:6], "ROW_NO"], [*RATES[4][:6], "5"]])
    rates, rejected = ingest_rate_workbooks(spark, scratch_dir)
    names = ["route_id", "origin", "destination", "price", "transit_time", "free_time", "dthc", "row_no"]
    sheet = [dict(zip(names, row)) | {"row_no": int(row[-1]), "carrier": "cma"} for row in RATES]
    sheet[4] |= {"carrier": "zim", "dthc": None}
    schema = "row_no long, carrier string, " + ", ".join(f"{name} string" for name in names[:-1])
    table = spark.createDataFrame([tuple(row[f.split()[0]] for f in schema.split(", ")) for row in sheet], schema)
    assert sorted(rates.collect()) == sorted(conform_rate_sheets(table).collect())
    assert {(r.row_no, r.reason) for r in rejected.collect()} == {(3, "blank route id"), (2, "bad price")}


@pytest.mark.parametrize("missing", [0, 1, 2, 3])
def test_a_missing_column_is_named_with_its_workbook(spark, scratch_dir, missing):
    write_workbook(scratch_dir, "one", "good", [HEADINGS, *RATES[:1]])
    write_workbook(scratch_dir, "one", "short", [HEADINGS[:missing] + HEADINGS[missing + 1 :], *RATES[:1]])
    with pytest.raises((PySparkException, Py4JJavaError), match=r"short\.xlsx has no column .*" + HEADINGS[missing].split(" (")[0]):
        ingest_rate_workbooks(spark, scratch_dir)[0].collect()
