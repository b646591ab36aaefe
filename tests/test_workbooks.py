"""XLSX workbook reading on a workbook written by the test itself."""

import io
import os
import zipfile

import pytest

from freightlens.sources.workbooks import UnreadableWorkbook, number_text, scan_rate_workbooks, workbook_cells

_NS = 'xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main"'


def _workbook() -> bytes:
    buf = io.BytesIO()
    with zipfile.ZipFile(buf, "w") as z:
        z.writestr(
            "xl/workbook.xml",
            f'<workbook {_NS} xmlns:r="http://schemas.openxmlformats.org/officeDocument/2006/relationships">'
            '<sheets><sheet name="A" sheetId="1" r:id="rId7"/><sheet name="B" sheetId="2" r:id="rId8"/></sheets></workbook>',
        )
        z.writestr(
            "xl/_rels/workbook.xml.rels",
            '<Relationships xmlns="http://schemas.openxmlformats.org/package/2006/relationships">'
            '<Relationship Id="rId8" Target="worksheets/other.xml"/><Relationship Id="rId7" Target="worksheets/data.xml"/></Relationships>',
        )
        z.writestr("xl/sharedStrings.xml", f"<sst {_NS}><si><t>route_id</t></si><si><t>price</t></si></sst>")
        z.writestr(
            "xl/worksheets/data.xml",
            f'<worksheet {_NS}><sheetData><row r="1"><c r="A1" t="s"><v>0</v></c><c r="B1" t="s"><v>1</v></c></row>'
            '<row r="2"><c r="A2"><v>12.0</v></c><c r="B2"><v>1234.50</v></c></row>'
            '<row r="3"><c r="B3" t="inlineStr"><is><t>n/a</t></is></c></row><row r="4"></row></sheetData></worksheet>',
        )
        z.writestr("xl/worksheets/other.xml", f'<worksheet {_NS}><sheetData><row r="1"><c r="A1"><v>9</v></c></row></sheetData></worksheet>')
    return buf.getvalue()


def test_workbook_cells():
    assert workbook_cells("f.xlsx", _workbook()) == [
        ("f.xlsx", 2, "route_id", "12"),
        ("f.xlsx", 2, "price", "1234.5"),
        ("f.xlsx", 3, "route_id", None),
        ("f.xlsx", 3, "price", "n/a"),
    ]


def test_number_text():
    assert [number_text(v) for v in ("12.0", "0.125", "1E3", "-0.0")] == ["12", "0.125", "1000", "0"]


def test_not_a_workbook():
    with pytest.raises(UnreadableWorkbook):
        workbook_cells("bad.xlsx", b"not a zip")


def test_scan_folder(spark, scratch_dir):
    with open(os.path.join(scratch_dir, "rates.xlsx"), "wb") as fh:
        fh.write(_workbook())
    rows = scan_rate_workbooks(spark, scratch_dir).collect()
    assert sorted((r.file, r.row, r.header, r.value) for r in rows)[0] == ("rates.xlsx", 2, "price", "1234.5")
