"""Tests for the CLI and the SQL scripts and reports it runs."""

import inspect
import logging

import pandas as pd
import pytest
from pyspark.sql.functions import expr

from foresift.catalog import all_jobs
from foresift.cli import main
from foresift.models.linear import fit_linear_model
from foresift.plans.exchange.scripts import run_script, split_script
from foresift.sources.locations import Location, parquet_tables

SCRIPT = """-- It's a comment with a quote; and /* BLOCK END -- not this one */
CREATE OR REPLACE TEMPORARY VIEW noted AS /* BLOCK START -- don't mind this */
SELECT id, '/* BLOCK END -- nor this */ -- kept' AS note FROM primary_table;
/*
BLOCK END -- Add
  a note
*/
/* only a comment */ /* BLOCK END -- Nothing */
SELECT id, note, top_key(value_counts(tokens(name))) AS word FROM noted JOIN people USING (id) -- the result
"""


@pytest.fixture
def run(spark, monkeypatch):
    monkeypatch.setattr("foresift.cli.build_session", lambda **_: spark)
    return lambda *arguments: main([str(argument) for argument in arguments])


def test_every_job_is_listed_and_accepts_spark_and_data_dir(run, capsys):
    run("list")
    assert len(capsys.readouterr().out.splitlines()) == len(all_jobs()) > 100
    for job in all_jobs().values():
        inspect.signature(job).bind("spark", "data_dir")


def test_split_script_ignores_quoted_and_commented_out_markers():
    assert [block.description for block in split_script(SCRIPT)] == [
        "Add a note",
        "Final statement",
    ]


def test_script_runs_with_named_inputs(run, spark, tmp_path, caplog):
    (tmp_path / "features.sql").write_text(SCRIPT)
    (tmp_path / "people.csv").write_text("id,name\n1,ab cd cd\n")
    with caplog.at_level(logging.INFO, "foresift"):
        run(
            "script",
            tmp_path / "features.sql",
            "--input",
            f"people=csv:{tmp_path}/people.csv",
            "--output",
            "table:scripted",
        )
    assert spark.table("scripted").collect() == [
        (1, "/* BLOCK END -- nor this */ -- kept", "cd")
    ]
    assert "Block 1 of 2: Add a note" in caplog.text


@pytest.mark.parametrize(
    "arguments",
    [
        ["script", "absent.sql", "--input", "a=table:t", "--output", "table:u"],
        ["script", __file__, "--input", "table:t", "--output", "table:u"],
        ["script", __file__, "--input", "a=xml:t", "--output", "table:u"],
        ["script", __file__, "--input", "a=csv:absent.csv", "--output", "table:u"],
        ["run", "no_such_job", "."],
        ["run", "lift_table", ".", "--set", "colour=red"],
    ],
)
def test_rejects_invalid_arguments(run, arguments):
    with pytest.raises(SystemExit) as exc_info:
        run(*arguments)
    assert exc_info.value.code == 2


def test_quality_report_on_csv_file(run, tmp_path):
    towns = ["New York", "new  york", "Paris "]
    lines = [
        f"{n},{towns[n % 3]},{1000 if n == 7 else n % 4},{n % 28 + 1:02d}.02.2023,{'yes' if n % 2 else ''}"
        for n in range(200)
    ]
    (tmp_path / "in.csv").write_text(
        "\n".join(["id, town,price.in $,day,member", *lines, lines[0]])
    )
    run(
        "quality",
        f"csv:{tmp_path}/in.csv",
        "--identifier",
        "id",
        "--output",
        f"parquet:{tmp_path}/report",
    )
    report = pd.read_parquet(tmp_path / "report")
    assert {
        check: set(columns)
        for check, columns in report.groupby("check_name")["column_name"]
    } == {
        "column_name": {" town", "price.in $"},
        "date_format": {"day"},
        "distribution": {"price.in $"},
        "double_space": {" town"},
        "duplicate": {"*"},
        "format": {" town", "day"},
        "inlier": {"price.in $"},
        "missing": {"member"},
        "outlier": {"price.in $"},
        "text_variant": {" town"},
        "trailing_space": {" town"},
        "type": {"member"},
    }
    assert "special_character; rename to price_in" in set(report["detail"])


@pytest.mark.parametrize(
    "columns",
    [
        ["id"],
        [
            "string(id) AS text",
            "map(id, id) AS pairs",
            "timestamp_ntz '2024-01-01' AS at",
        ],
    ],
)
def test_quality_report_does_not_require_specific_column_types(
    run, spark, tmp_path, columns
):
    spark.range(3).selectExpr(*columns).createOrReplaceTempView("narrow")
    run("quality", "table:narrow", "--output", f"parquet:{tmp_path}")
    assert ("time_zone" in set(pd.read_parquet(tmp_path)["check_name"])) == (
        len(columns) > 1
    )


def test_scores_generated_table_with_saved_model(run, spark, tmp_path):
    (tmp_path / "columns.csv").write_text(
        'name,datatype,options\nx,int,"{""max_value"": 9}"\n'
    )
    run(
        "generate",
        f"csv:{tmp_path}/columns.csv",
        "--rows",
        50,
        "--output",
        f"csv:{tmp_path}/rows",
    )
    fit_linear_model(
        spark.range(200).selectExpr("id % 10 AS x"), expr("x > 4"), ["x"]
    ).save(spark, f"{tmp_path}/model")
    run(
        "score",
        f"csv:{tmp_path}/rows",
        "--model",
        tmp_path / "model",
        "--output",
        "table:scored_rows",
    )
    scored = spark.table("scored_rows").toPandas()
    assert len(scored) == 50 and ((scored["score"] > 0.5) == (scored["x"] > 4)).all()


def test_sql_comments_do_not_affect_script_result(spark, tmp_path):
    spark.range(1_000_000).selectExpr(
        "id", "1 AS shop", "nullif(id % 3, 2) AS item"
    ).write.parquet(str(tmp_path / "sales.parquet"))
    script = tmp_path / "script.sql"
    script.write_text(
        "/* reads data/*.csv */ CREATE OR REPLACE TEMPORARY VIEW early AS SELECT * FROM sales -- from C:\\data\\\n"
        "WHERE id < 999999 /* BLOCK END -- Filter */\n"
        "SELECT /*+ COALESCE(1) */ 'counts_by(a, b, c)', counts_json(counts) FROM counts_by(early, shop, item)"
    )
    assert "/*+ COALESCE(1) */" in split_script(script.read_text())[1].statement
    result = run_script(
        spark,
        script,
        parquet_tables(str(tmp_path), "sales"),
        Location("parquet", f"{tmp_path}/out"),
    )
    assert result.collect() == [
        ("counts_by(a, b, c)", '{"0":333333,"1":333333,"==Missing==":333333}')
    ]
