import datetime as dt

import pytest

from clickpulse.__main__ import JOBS, job_parameters, main


def test_list_names_every_job(capsys):
    assert main(["--list"]) == 0
    assert set(capsys.readouterr().out.split()) == set(JOBS)


def test_report_job_writes_text(spark, data_root, tmp_path):
    out = str(tmp_path / "reports")
    assert main(["hot_items_report", "--tables", f"{data_root}/sf0.001", "--out", out, "--format", "text"]) == 0
    text = "".join(p.read_text() for p in sorted((tmp_path / "reports").glob("part-*")))
    assert text.startswith("window_end=")
    assert "No1: item_id=" in text


def test_a_stream_is_carried_on_from_the_command_line(spark, data_root, tmp_path):
    command = ["stream_hot_items", "--tables", f"{data_root}/sf0.001", "--set", f"workdir={tmp_path}/work", "--set", "n=1"]
    assert main([*command, "--out", f"{tmp_path}/first", "--set", "finish=false"]) == 0
    assert main([*command, "--out", f"{tmp_path}/second"]) == 0
    first, second = (spark.read.parquet(f"{tmp_path}/{name}") for name in ("first", "second"))
    assert first.exceptAll(second).isEmpty() and second.where("row_num > 1").isEmpty()
    assert second.count() == second.select("window_end").distinct().count() > first.count()


def test_parameters_have_the_types_of_the_job():
    assert job_parameters("publish_hot_items", ["first_day=2024-01-02"]) == {"first_day": dt.date(2024, 1, 2)}
    assert job_parameters("approx_hot_items_hourly", ["error=0.01", "n=3"]) == {"error": 0.01, "n": 3}
    with pytest.raises(ValueError):
        job_parameters("hot_items", ["colour=red"])
