"""Readers and landing jobs on small files written by the tests."""

from __future__ import annotations

import datetime as dt
import io
import os
import tempfile
import zipfile

import numpy as np
import pytest
from marketlens.sources.files import SZSE_SUMMARY_COLUMNS, read_calendar_csv, read_daily_tables


def _tmp() -> str:
    return tempfile.mkdtemp(prefix="marketlens-test-")


def _xlsx(rows: list[list], sheet: str = "成交明细") -> bytes:
    """A small workbook using a shared-string table, as spreadsheet programs save them."""
    strings: list[str] = []

    def cell(ref, v):
        if v is None:
            return ""
        if isinstance(v, (int, float)):
            return f'<c r="{ref}"><v>{v}</v></c>'
        if v not in strings:
            strings.append(v)
        return f'<c r="{ref}" t="s"><v>{strings.index(v)}</v></c>'

    body = "".join(
        f'<row r="{i}">' + "".join(cell(f"{chr(65 + j)}{i}", v) for j, v in enumerate(r)) + "</row>"
        for i, r in enumerate(rows, start=1)
    )
    ns = 'xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main"'
    rel = "http://schemas.openxmlformats.org/package/2006/relationships"
    sst = "".join(f"<si><t>{s}</t></si>" for s in strings)
    buf = io.BytesIO()
    with zipfile.ZipFile(buf, "w") as z:
        z.writestr("xl/workbook.xml", f'<workbook {ns} xmlns:r="http://schemas.openxmlformats.org/officeDocument/2006/relationships"><sheets><sheet name="说明" sheetId="1" r:id="rId9"/><sheet name="{sheet}" sheetId="2" r:id="rId2"/></sheets></workbook>')
        z.writestr("xl/_rels/workbook.xml.rels", f'<Relationships xmlns="{rel}"><Relationship Id="rId2" Target="worksheets/sheet2.xml" Type="w"/><Relationship Id="rId9" Target="worksheets/sheet1.xml" Type="w"/></Relationships>')
        z.writestr("xl/worksheets/sheet1.xml", f"<worksheet {ns}><sheetData/></worksheet>")
        z.writestr("xl/worksheets/sheet2.xml", f"<worksheet {ns}><sheetData>{body}</sheetData></worksheet>")
        z.writestr("xl/sharedStrings.xml", f"<sst {ns}>{sst}</sst>")
    return buf.getvalue()


HEADER = ["合约", "交易日期", "成交时间", "买/卖", "成交价", "开/平", "手数", "手续费"]
# Made-up statement heading lines and fills.
LEAD = [[f"heading {i}"] for i in range(9)]


def _bars(path: str, layout, rows):
    out = np.zeros(len(rows), dtype=layout.dtype)
    for i, r in enumerate(rows):
        for (name, _, _), v in zip(layout.fields, r):
            out[name][i] = v
    with open(path, "wb") as fh:
        fh.write(out.tobytes())


def test_calendar_csv(spark):
    root = _tmp()
    with open(f"{root}/cal.csv", "w") as fh:
        fh.write("trade_date\n2025-01-03\n2025-01-02\n2025-01-03\n")
    assert sorted(r.trade_date for r in read_calendar_csv(spark, f"{root}/cal.csv").collect()) == [dt.date(2025, 1, 2), dt.date(2025, 1, 3)]
    with open(f"{root}/bad.csv", "w") as fh:
        fh.write("trade_date\n2025-01-02\nnot a date\n")
    with pytest.raises(Exception, match="not a yyyy-MM-dd"):
        read_calendar_csv(spark, f"{root}/bad.csv").collect()


def _day_file(root, folder, lines):
    os.makedirs(f"{root}/{folder}", exist_ok=True)
    with open(f"{root}/{folder}/szse_summary.csv", "w", encoding="utf-8") as fh:
        fh.write("\n".join(lines) + "\n")


def test_daily_tables_take_the_date_from_the_folder(spark):
    root = _tmp()
    header = ",".join(h for h, _, _ in SZSE_SUMMARY_COLUMNS)
    _day_file(root, "20250102", [header, "股票,10,100.5,,", "主板A股,4,50,1,2"])
    _day_file(root, "20251399", [header, "股票,1,1,1,1"])
    _day_file(root, "notes", [header, "股票,1,1,1,1"])
    got = sorted(tuple(r) for r in read_daily_tables(spark, root, "szse_summary.csv", SZSE_SUMMARY_COLUMNS).collect())
    assert got == [
        (dt.date(2025, 1, 2), 0, "股票", 10, 100.5, None, None),
        (dt.date(2025, 1, 2), 1, "主板A股", 4, 50.0, 1.0, 2.0),
    ]
    _day_file(root, "20250103", ["wrong,header", "x,1"])
    with pytest.raises(Exception, match="unexpected header"):
        read_daily_tables(spark, root, "szse_summary.csv", SZSE_SUMMARY_COLUMNS).collect()


def _put(path: str, text: str) -> str:
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "w", encoding="utf-8", newline="") as fh:
        fh.write(text)
    return path


@pytest.mark.parametrize("text", ["trade_date\n2024-01-02\n\n2024-01-03\n", "trade_date\n2024-01-02\n\n", "trade_date\n2024-01-02\nsoon", "day\n2024-01-02\n"])
def test_a_calendar_with_a_blank_or_wrong_line_fails(spark, text):
    with pytest.raises(Exception, match="not a yyyy-MM-dd date"):
        read_calendar_csv(spark, _put(f"{_tmp()}/calendar.csv", text)).collect()


def test_calendar_line_ends_and_quotes(spark):
    path = _put(f"{_tmp()}/calendar.csv", 'trade_date\r\n2024-01-02\r\n"2024-01-03"\n2024-01-02')
    assert sorted(r.trade_date.day for r in read_calendar_csv(spark, path).collect()) == [2, 3]


NOTES = [("名称", "name", "string"), ("数量", "n", "double"), ("备注", "note", "string")]


def test_quoted_line_breaks_come_back_as_written(spark):
    root, day = _tmp(), dt.date(2024, 1, 2)
    _put(f"{root}/20240102/t.csv", '名称,数量,备注\r\n"a\r\nb ""q"", c",1.5," x "\r\nz,,"last\r"\r\n')
    _put(f"{root}/20240103/t.csv", "a broken file")
    assert [tuple(r) for r in read_daily_tables(spark, root, "t.csv", NOTES, [day, dt.date(2024, 1, 9)]).orderBy("row_no").collect()] == [
        (day, 0, 'a\r\nb "q", c', 1.5, " x "), (day, 1, "z", None, "last\r")
    ]
    assert read_daily_tables(spark, root, "t.csv", NOTES, [dt.date(2024, 1, 9)]).count() == 0


def test_a_number_that_cannot_be_read_fails(spark):
    root = _tmp()
    _put(f"{root}/20240102/t.csv", "名称,数量,备注\na,1O,b\n")
    with pytest.raises(Exception, match="(?i)malformed"):
        read_daily_tables(spark, root, "t.csv", NOTES).collect()
