"""Tests for reading CSV files with headers: exact type inference and low per-line overhead."""

from floorsmith.functions.csv_lines import type_inference_checks
from floorsmith.plans.materialize import create_local_dataframe, pin
from floorsmith.sources import exports
from floorsmith.sources.reports import read_csv
from tests.support import to_sorted_rows


def test_header_detection_avoids_sort_aggregate(spark, tmp_path, monkeypatch, capsys):
    monkeypatch.setattr(
        exports, "pin", lambda df, **kwargs: df.explain() or pin(df, **kwargs)
    )
    session = spark.newSession()
    session.conf.set("spark.sql.files.maxPartitionBytes", "16")
    (tmp_path / "a.csv").write_text("n\r\n" + "".join(f"{n}\r\n" for n in range(2, 20)))
    lines_df = exports.read_path_lines(session, str(tmp_path)).select(
        "line_no", "text", "names"
    )
    assert to_sorted_rows(lines_df) == [
        (1, "n", ["n"]),
        *[(n, str(n), ["n"]) for n in range(2, 20)],
    ]
    assert "SortAggregate" not in capsys.readouterr().out


def test_type_inference_includes_last_line(spark, tmp_path):
    lines = [
        "a,b,c,d,e,f,g",
        *["1,1,1,1,,,true"] * 3000,
        "2,3000000000,.5,x,2023-01-02,,False",
    ]
    (tmp_path / "a.csv").write_text("\n".join(lines))
    dtypes = [
        dtype
        for _, dtype in read_csv(spark, str(tmp_path), infer_types=True).rows.dtypes
    ]
    assert dtypes == ["int", "bigint", "double", "string", "date", "string", "boolean"]


def test_type_inference_detects_doubles(spark):
    doubles = ["1", " -1. ", "+.5", "1.e3", "1E-400", "NaN", " -Infinity"]
    non_doubles = [
        "2023-01-02",
        ".",
        "1e",
        "e1",
        "1 2",
        "1e999",
        "1d",
        "--1",
        "\t1",
        " ",
    ]
    df = create_local_dataframe(
        spark, [(text,) for text in doubles + non_doubles], "text string"
    )
    actual = dict(
        to_sorted_rows(df.select("text", type_inference_checks("text")["double"]))
    )
    assert actual == {text: text in doubles for text in doubles + non_doubles}
