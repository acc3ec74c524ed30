"""Types found in uploaded files without a schema, and the tables stored from them."""

import random

import pytest

from tidewater.sources import uploads


def upload(tmp_path, text, name="upload.csv"):
    path = tmp_path / name
    path.write_bytes(text.encode())
    return str(path)


def types(spark, path):
    return {name: kind for name, kind, _, _ in uploads.infer_types(uploads.read_fields(spark, path))}


FIELDS = {
    "bigint": ["0", "-7", "+12", "007", "9223372036854775807", "-9223372036854775808"],
    "double": ["9223372036854775808", "1.5", "-.5", "2.", "1e300", "+1E-3"],
    "boolean": ["true", "FALSE", "True"],
    "string": ["5+", "1 ", "1,5", "0x10", "1e", ".", "NaN", "2026-01-05", "١٢", "yes", "t", "a\nb", 'say "x"', "1_000", "1.5f", "7L"],
}


@pytest.mark.parametrize("kind", FIELDS)
def test_each_field_decides_the_type_of_its_column(spark, kind):
    rows = spark.createDataFrame([(f,) for f in FIELDS[kind]], "f string")
    found = [next(t for t, bit in uploads.TYPES.items() if r.fits & bit) for r in rows.select(uploads.fitting_types(rows.f).alias("fits")).collect()]
    assert found == [kind] * len(found)


def test_one_late_text_makes_a_column_text_in_any_order(spark, tmp_path):
    rows = [f"{i},{i}.5,{'true' if i % 2 else 'False'},," for i in range(20_000)]
    header = "rooms,area,lift,nothing,note"
    assert types(spark, upload(tmp_path, "\n".join([header, *rows]))) == {
        "rooms": "bigint", "area": "double", "lift": "boolean", "nothing": "double", "note": "double"}
    rows.append('5+,7,true,"",é')
    for name in ("last.csv", "mixed.csv"):
        assert types(spark, upload(tmp_path, "\n".join([header, *rows]), name)) == {
            "rooms": "string", "area": "double", "lift": "boolean", "nothing": "double", "note": "string"}
        random.Random(1).shuffle(rows)


def test_stored_tables_hold_the_values(spark, tmp_path):
    text = 'id,a.b,"text, ""quoted"""\n1,2.50," two\r\nlines, one ""word"" "\n,1e3,\n"3","",x\n'
    report = uploads.store_uploads(spark, {"first": upload(tmp_path, text), "empty": upload(tmp_path, "x,y\n", "empty.csv")}, f"{tmp_path}/store")
    assert sorted(tuple(r) for r in report.collect()) == [
        ("empty", "x", 1, "double", 0, 0), ("empty", "y", 2, "double", 0, 0),
        ("first", "a.b", 2, "double", 3, 1), ("first", "id", 1, "bigint", 3, 1), ("first", 'text, "quoted"', 3, "string", 3, 1)]
    stored = spark.read.parquet(f"{tmp_path}/store/first")
    assert sorted((tuple(r) for r in stored.collect()), key=str) == sorted(
        [(1, 2.5, ' two\r\nlines, one "word" '), (None, 1000.0, None), (3, None, "x")], key=str)
