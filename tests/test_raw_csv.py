"""Raw tables from landed CSV files, whose column types follow from their values."""

import gzip

import pytest

from tripworks.plans.raw_tables import build_from_csv, common_type
from tripworks.session import new_run_dir
from tripworks.sinks.tables import Warehouse
from tripworks.sources.files import MissingFileError, csv_kinds, infer_csv_types

COLUMNS = ["flag", "big", "code", "n", "x", "at", "none", "a, b"]


def land(folder, month, *rows, columns=COLUMNS):
    lines = [",".join(f'"{c}"' if "," in c else c for c in columns)] + [",".join(r[c] for c in columns) for r in map(dict, (zip(COLUMNS, r, strict=True) for r in rows))]
    with gzip.open(folder / f"green_tripdata_2019-{month:02d}.csv.gz", "wt") as file:
        file.write("\n".join(lines) + "\n")


def test_types_follow_from_all_values(spark, tmp_path):
    w = Warehouse(spark, new_run_dir(spark, "t"), "raw_csv_test")
    land(tmp_path, 1, ("TRUE", "12345678901234567890", "2.0", "7", "1", "2019-01-01 00:00:00", "", '"x, y"'), ("false", "1", "x", "", "2", "2019-01-02 03:04:05", "", ""))
    land(tmp_path, 2, ("Y", "2", "3", "8", "1.5", "2019-02-01 00:00:00", "", "z"), columns=COLUMNS[::-1])
    with pytest.raises(MissingFileError, match="2019-12"):
        build_from_csv(w, str(tmp_path), "green", [2019])
    for month in range(3, 12):
        land(tmp_path, month, ("", "", "", str(month), "", "", "", ""))
    land(tmp_path, 12)
    found = {r.column_name: (r.data_type, r.filled_rows) for r in build_from_csv(w, str(tmp_path), "green", [2019]).collect()}
    assert found == {"flag": ("string", 3), "big": ("double", 3), "code": ("string", 3), "n": ("bigint", 11), "x": ("double", 3),
                     "at": ("timestamp_ntz", 3), "none": ("string", 0), "a, b": ("string", 2)}
    stored = w.table("green_tripdata")
    assert stored.columns == COLUMNS
    assert {(r.flag, r["a, b"]) for r in stored.where("flag is not null").collect()} == {("TRUE", "x, y"), ("false", None), ("Y", "z")}
    assert {r.big for r in stored.where("big > 2").collect()} == {12345678901234567890.0}
    assert stored.count() == 12
    land(tmp_path, 1)  # converted already, so it isn't read again
    assert build_from_csv(w, str(tmp_path), "green", [2019]).where("column_name = 'flag'").first().filled_rows == 3


def test_mixed_types():
    assert common_type({"bigint", "double"}) == "double"
    assert common_type({"bigint", "timestamp_ntz"}) == common_type({"string", "double"}) == "string"


def test_each_value_is_typed_once(spark):
    values = ["+7", "12345678901234567890", ".5", "1.e-3", "2019-01-01T00:00:00.5", "2019-02-30 00:00:00", "1.2.3", "e5", " 1", ""]
    text = spark.createDataFrame([(v, f"{i}.csv") for i, v in enumerate(values)] + [(None, "0.csv")], "`a.b` string, source_file string")
    found = infer_csv_types([text])
    assert [found[f"{i}.csv"]["a.b"][0] for i in range(len(values))] == ["bigint", "double", "double", "double", "timestamp_ntz", *["string"] * 5]
    assert found["0.csv"]["a.b"][1] == 1
    plan = csv_kinds(text)._jdf.queryExecution().optimizedPlan().toString()
    aggregate = next(line for line in plan.splitlines() if "Aggregate" in line)
    assert "RLIKE" not in aggregate and plan.count("Project") == 1
