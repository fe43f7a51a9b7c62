"""The three parsing dialects on made-up export lines, one per case of their differences."""

import os

import pytest

from tablesync.operators import dialects
from tablesync.sources.files import read_csv_typed, read_text_lines

# Made-up employee lines, one for each way the dialects differ.
CASES = {
    "clean": "1,Ada,41,Oslo,Finance,61000",
    "header_again": "id,name,age,city,department,salary",
    "upper_header": "ID,name,age,city,department,salary",
    "blank": "",
    "too_few": "2,Bo,36,Lima",
    "too_many": "3,Cy,23,Lima,Support,48000,extra",
    "quoted_comma": '4,Di,52,"Paris, FR",Legal,83000',
    "quoted_text": '5,"Lu",29,Suva,Support,50000',
    "padded": " 6 , Ed , 30 , Riga , Legal , 70000 ",
    "empty_text": "7,,30,Riga,Legal,70000",
    "empty_int": "8,Fa,,Riga,Legal,70000",
    "junk_suffix": "9,Gu,30,Riga,Legal,92000junk text",
    "decimal": "10,Ha,12.9,Riga,Legal,70000",
    "hex": "11,Io,0x1A,Riga,Legal,70000",
    "underscore": "12,Jo,30,Riga,Legal,1_000",
    "wide": "13,Ka,30,Riga,Legal,3000000000",
}


NAMES = {i + 2: name for i, name in enumerate(CASES)}


@pytest.fixture(scope="module")
def case_lines(spark):
    """All cases in one made-up file, after a header line."""
    rows = [("cases.csv", 1, "id,name,age,city,department,salary")]
    rows += [("cases.csv", i + 2, value) for i, value in enumerate(CASES.values())]
    return spark.createDataFrame(rows, "path string, line_no long, value string")


def by_case(rows):
    return {NAMES[r.line_no]: r for r in rows if r.line_no in NAMES}


def test_lenient_reading(spark, case_lines):
    got = by_case(dialects.parse_lines_lenient(case_lines).collect())
    assert set(got) == {"clean", "upper_header", "padded", "empty_text", "empty_int", "junk_suffix", "decimal",
                        "hex", "underscore", "quoted_text", "wide"}
    assert got["upper_header"].id is None and got["upper_header"].name == "name"
    assert (got["padded"].id, got["padded"].name, got["padded"].salary) == (6, "Ed", 70000)
    assert got["empty_text"].name == "" and got["empty_int"].age is None
    assert got["junk_suffix"].salary == 92000 and got["decimal"].age == 12 and got["hex"].age == 26
    assert got["underscore"].salary == 1 and got["quoted_text"].name == '"Lu"' and got["wide"].salary == 3000000000


def _write(folder, name, text, newline="\n"):
    path = os.path.join(folder, name)
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "w", encoding="utf-8", newline="") as f:
        f.write(text.replace("\n", newline))
    return path


# Made-up export with the shape of a dirty hand export: header, clean rows, text glued to a salary, notes.
SMALL_DIRTY = """id,name,age,city,department,salary
1,Ada,41,Oslo,Finance,61000
2,Bo,36,Buenos Aires,Field Sales,72000
3,Cy,23,Lima,Support,48000
4,Di,52,Riga,Legal,83000
5,Ed,29,Suva,Support,50000see note below
exported by hand
do not edit
"""


def test_small_dirty_export_in_all_three_dialects(spark, tmp_path):
    folder = str(tmp_path / "exports")
    _write(folder, "small_dirty.csv", SMALL_DIRTY)
    typed = read_csv_typed(spark, folder).collect()
    assert len(typed) == 7 and sum(r.salary or 0 for r in typed) == 264000
    assert sum(1 for r in typed if all(v is None for v in r)) == 2
    assert [r.salary for r in typed if r.id == 5] == [None]
    text = read_text_lines(spark, folder, base=folder)
    lenient = dialects.parse_lines_lenient(text).collect()
    assert len(lenient) == 5 and sum(r.salary for r in lenient) == 314000
    with pytest.raises(Exception, match="strict parse failed"):
        dialects.parse_lines_strict(text).collect()


def test_text_reader_line_endings_and_bom(spark, tmp_path):
    folder = str(tmp_path / "text")
    _write(folder, "a/crlf.txt", "\ufeffone\ntwo\n\nfour\n", newline="\r\n")
    _write(folder, "b/lone_cr.txt", "x\ry\n")
    _write(folder, "c/empty.txt", "")
    got = sorted((r.path, r.value) for r in read_text_lines(spark, folder, base=folder).collect())
    assert got == [("a/crlf.txt", ""), ("a/crlf.txt", "four"), ("a/crlf.txt", "one"), ("a/crlf.txt", "two"),
                   ("b/lone_cr.txt", "x"), ("b/lone_cr.txt", "y")]


def test_typed_csv_rules(spark, tmp_path):
    folder = str(tmp_path / "csv")
    _write(folder, "one.csv", 'h\n1,"Lu",+7,"Paris, FR",x,"a""b"\n 2,  pad ,3,c,d,0x1A\n9,n\n\n   \n1,a,2,b,c,3,extra\n',
           newline="\r\n")
    _write(folder, "two.csv", "1,first line is lost,1,a,b,1\n2,kept,2,a,b,2147483648\n")
    _write(folder, "header_only.csv", "id,name,age,city,department,salary\n")
    _write(folder, "empty.csv", "")
    rows = read_csv_typed(spark, folder).collect()
    by = {(r.id, r.name): r for r in rows}
    assert by[(1, "Lu")].age == 7 and by[(1, "Lu")].city == "Paris, FR" and by[(1, "Lu")].salary is None
    assert by[(None, "  pad ")].salary is None and by[(9, "n")].age is None
    assert by[(1, "a")].salary == 3 and by[(2, "kept")].salary is None
    assert all(r.name != "first line is lost" for r in rows)
    whitespace_rows = [r for r in rows if all(v is None for v in r)]
    assert len(rows) - len(whitespace_rows) == 5


def test_csv_drops_exactly_the_first_line(spark, tmp_path):
    # Made-up files that open with an empty line and with a line of blanks.
    folder = str(tmp_path / "blank_first")
    _write(folder, "empty.csv", "\n1,a,1,b,c,1\n2,a,1,b,c,1\n")
    _write(folder, "blanks.csv", "  \n3,a,1,b,c,1\n")
    assert sorted(r.id for r in read_csv_typed(spark, folder).collect()) == [1, 2, 3]


def test_long_quoted_text_is_one_field(spark):
    line = spark.createDataFrame([('1,"' + "x," * 10_000 + '",2',)], "value string")
    assert line.select(dialects.csv_field_count(line["value"]).alias("n")).first().n == 3
