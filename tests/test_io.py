"""Sources and sinks: each writes to a fresh folder and reads back what it wrote."""

from __future__ import annotations

import glob
import io
import json
import os
import tempfile
import zipfile
from concurrent.futures import ThreadPoolExecutor

import pyarrow.parquet as pq
import pytest

from carecost.plans import queries as q
from carecost.sources import tables
from carecost.sources.sinks import OutdatedWriter, TableStore, write_lines, write_mapping, write_records
from carecost.sources.workbook import sheet_rows


@pytest.fixture()
def folder():
    return tempfile.mkdtemp(prefix="carecost-io-")


def test_services_csv_is_read_by_name_with_tokens_nulled(spark, folder):
    path = os.path.join(folder, "services.csv")
    # Made-up rows for the test; columns are deliberately out of order, with an extra column.
    header = ("Extra,HCPCS_Cd,Rndrng_NPI,Rndrng_Prvdr_Last_Org_Name,Rndrng_Prvdr_St1,Rndrng_Prvdr_City,"
              "Rndrng_Prvdr_State_Abrvtn,Rndrng_Prvdr_Zip5,HCPCS_Desc,Tot_Benes,Tot_Srvcs,Avg_Sbmtd_Chrg,"
              "Avg_Mdcr_Alowd_Amt,Avg_Mdcr_Pymt_Amt,src_line")
    lines = [header,
             'x,99213,1000000001,"Smith, ""Jo""",1 Main St,Ames,IA,02100,Office visit,12,14.5,100,80,60,1',
             "x,99212,1000000002,NA,2 Elm St,Ames,IA,NA,Office visit,,3,50,40,30,2"]
    with open(path, "w") as fh:
        fh.write("\n".join(lines) + "\n")
    from carecost.operators.cleaning import typed_services

    rows = typed_services(tables.read_services(spark, path)).orderBy("src_line").collect()
    assert rows[0].Rndrng_Prvdr_Last_Org_Name == 'Smith, "Jo"'
    assert rows[0].Rndrng_Prvdr_Zip5 == "02100" and rows[0].Tot_Srvcs == 14.5
    assert rows[0].Estimated_Average_Payment == 20.0
    assert rows[1].Rndrng_Prvdr_Last_Org_Name is None and rows[1].Rndrng_Prvdr_Zip5 is None
    assert rows[1].Tot_Benes is None


def test_code_list_csv_keeps_quoted_commas(spark, folder):
    path = os.path.join(folder, "codes.csv")
    with open(path, "w", encoding="utf-8") as fh:
        fh.write('HCPCS Code,Description\n99213,"Office visit, est – 15 min"\n99213,Later text\n')
    rows = tables.read_code_list(spark, path).collect()
    assert [r.description for r in sorted(rows, key=lambda r: r.line_no)] == ["Office visit, est – 15 min", "Later text"]


def test_code_lines_text_and_dictionary_json(spark, folder):
    text = os.path.join(folder, "lines.txt")
    with open(text, "w") as fh:
        fh.write("CODE\tDESCRIPTION\n99213\tOffice  visit \tE/M\nno tab here\n")
    lines = tables.read_code_lines(spark, text).orderBy("line_no").collect()
    assert [(r.line_no, r.value) for r in lines] == [
        (1, "CODE\tDESCRIPTION"), (2, "99213\tOffice  visit \tE/M"), (3, "no tab here")]
    dictionary = os.path.join(folder, "abbr.json")
    with open(dictionary, "w") as fh:
        json.dump({"ct": "computed tomography", "w/o": "without"}, fh, indent=2)
    pairs = {(r.abbr, r.expansion) for r in tables.read_dictionary(spark, dictionary).collect()}
    assert pairs == {("ct", "computed tomography"), ("w/o", "without")}


def _workbook(rows: list[list[str | None]]) -> bytes:
    """A minimal .xlsx: shared strings for the header, inline strings for the body."""
    ns = 'xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main"'
    shared = rows[0]
    sheet_rows = []
    for i, row in enumerate(rows, start=1):
        cells = []
        for j, value in enumerate(row):
            ref = f"{chr(65 + j)}{i}"
            if value is None:
                continue
            if i == 1:
                cells.append(f'<c r="{ref}" t="s"><v>{shared.index(value)}</v></c>')
            else:
                cells.append(f'<c r="{ref}" t="inlineStr"><is><t>{value}</t></is></c>')
        sheet_rows.append(f'<row r="{i}">{"".join(cells)}</row>')
    buf = io.BytesIO()
    with zipfile.ZipFile(buf, "w") as zf:
        zf.writestr("xl/sharedStrings.xml",
                    f"<sst {ns}>" + "".join(f"<si><t>{s}</t></si>" for s in shared) + "</sst>")
        zf.writestr("xl/worksheets/sheet1.xml", f"<worksheet {ns}><sheetData>{''.join(sheet_rows)}</sheetData></worksheet>")
    return buf.getvalue()


def test_catalog_workbooks(spark, folder):
    book = _workbook([["HCPC", "SEQNUM", "LONG DESCRIPTION", "SHORT DESCRIPTION"],
                      ["0001U", "10", "Red cell antigen typing", None],
                      ["99213", "10", "N/A", "Office visit"]])
    with open(os.path.join(folder, "catalog.xlsx"), "wb") as fh:
        fh.write(book)
    rows = {tuple(r) for r in tables.read_catalog(spark, folder).collect()}
    assert rows == {("0001U", "Red cell antigen typing", None), ("99213", None, "Office visit")}

    assert len(list(sheet_rows(book))) == 3


def test_workbook_without_a_header_fails(spark, folder):
    with open(os.path.join(folder, "catalog.xlsx"), "wb") as fh:
        fh.write(_workbook([["HCPC", "SHORT DESCRIPTION"], ["99213", "Office visit"]]))
    with pytest.raises(Exception, match="has no column LONG DESCRIPTION"):
        tables.read_catalog(spark, folder).collect()


def test_table_store_replaces_and_creates(spark, folder):
    store = TableStore(spark, os.path.join(folder, "store"), register=True)
    first = store.replace(spark.createDataFrame([(1,)], "x int"), "t_demo")
    assert first.count() == 1
    store.replace(spark.createDataFrame([(2,), (3,)], "x int"), "t_demo")
    assert sorted(r.x for r in store.read("t_demo").collect()) == [2, 3]
    assert sorted(r.x for r in spark.table("t_demo").collect()) == [2, 3]
    store.create(spark.createDataFrame([(1,)], "x int"), "t_once")
    with pytest.raises(RuntimeError):
        store.create(spark.createDataFrame([(1,)], "x int"), "t_once")


def test_a_writer_with_an_outdated_base_is_refused(spark, folder):
    store = TableStore(spark, folder)
    table = lambda n: spark.range(n).selectExpr("id AS x")
    store.replace(table(1), "t")
    base = store.current("t")
    store.replace(table(2), "t", based_on=base)
    with pytest.raises(OutdatedWriter):
        store.replace(table(3), "t", based_on=base)
    assert store.read("t").count() == 2
    with pytest.raises(Exception, match="division"):  # a write that fails half way
        store.replace(table(9).selectExpr("raise_error('division by nothing') AS x"), "t")
    assert store.read("t").count() == 2
    store.publish("t", store.log("t").read(1)["folder"], based_on=store.current("t"))  # back to the first version
    assert store.read("t").count() == 1 and store.current("t") == 3


def test_two_writers_at_once_leave_a_whole_table(spark, folder):
    store = TableStore(spark, folder)
    with ThreadPoolExecutor(4) as pool:
        list(pool.map(lambda n: store.replace(spark.range(n), "t"), range(1, 9)))
    assert store.current("t") == 8 and store.log("t").numbers() == list(range(1, 9))
    assert store.read("t").count() in range(1, 9)


def test_registering_spares_tables_of_others(spark, folder):
    spark.range(3).write.option("path", f"{folder}/theirs").saveAsTable("t_theirs")
    with pytest.raises(RuntimeError, match="not a view of this store"):
        TableStore(spark, f"{folder}/store", register=True).replace(spark.range(1), "t_theirs")
    assert spark.table("t_theirs").count() == 3


def test_sorted_tables_are_read_in_few_row_groups(spark, folder):
    rows = spark.range(60_000).selectExpr("lpad(id * 7 % 1000, 5, '0') AS zip", "CAST(id % 60 AS STRING) AS code", "rand() AS price")
    store = TableStore(spark, folder)
    store.replace(rows, "t", sort_by=["zip", "code"], row_group_bytes=32_768)
    hits = total = 0
    for file in glob.glob(f"{store.log('t').read(1)['folder']}/*.parquet"):
        about = pq.ParquetFile(file).metadata
        for group in range(about.num_row_groups):
            zips = about.row_group(group).column(0).statistics
            total += 1
            hits += zips.min <= "00321" <= zips.max
    assert total > 15 and 1 <= hits <= 2


def test_records_lines_and_mapping_round_trip(spark, folder):
    # Made-up descriptions with quotes, backslashes and accents.
    rows = [("A1", 'say "hi" \\ there'), ("B2", "Côte – naïve"), ("C3", "")]
    df = spark.createDataFrame(rows, "HCPCS_Cd string, short_description string")
    write_records(df, os.path.join(folder, "records"))
    back = spark.read.schema("HCPCS_Cd string, short_description string").json(os.path.join(folder, "records"))
    assert sorted(map(tuple, back.collect())) == sorted(rows)

    lines = spark.createDataFrame([(3, "c"), (1, "a"), (2, "a")], "line_no long, d string")
    write_lines(lines, "d", os.path.join(folder, "lines"), "line_no")
    part = [f for f in os.listdir(os.path.join(folder, "lines")) if f.startswith("part-")]
    assert len(part) == 1
    with open(os.path.join(folder, "lines", part[0])) as fh:
        assert fh.read() == "a\na\nc\n"

    write_mapping(df.withColumnRenamed("HCPCS_Cd", "code"), "code", "short_description",
                  os.path.join(folder, "mapping"))
    part = [f for f in os.listdir(os.path.join(folder, "mapping")) if f.startswith("part-")]
    with open(os.path.join(folder, "mapping", part[0]), encoding="utf-8") as fh:
        assert json.loads(fh.read()) == dict(rows)


def test_exported_records_survive_the_round_trip(spark, small_dir):
    exported = q.export_generated_records(spark, small_dir)
    direct = q.generated_descriptions(spark, small_dir)
    assert sorted(map(tuple, exported.collect())) == sorted(map(tuple, direct.collect()))
