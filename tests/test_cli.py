import json
from pathlib import Path

import pytest

from cityloom.cli import main
from tests.deliveries import write_delivery_csv


@pytest.fixture
def cityloom(spark, warehouse, capsys):
    def run_cli(*args: object, status: int = 0) -> str:
        assert main([*map(str, args), "--warehouse", warehouse.root]) == status
        return capsys.readouterr().out

    return run_cli


def test_lists_jobs_with_descriptions(capsys):
    assert main(["jobs"]) == 0
    assert "Which towns are dearest" in capsys.readouterr().out


def test_parameterized_job_result_can_be_queried_and_exported(cityloom, sample_dir):
    cityloom(
        "run",
        "scatter_sample",
        "--data",
        sample_dir,
        "--set",
        "size=77",
        "--save",
        "points",
    )
    assert "|  78|" in cityloom("sql", "SELECT count(*) + ? AS size FROM points", 1)
    export_dir = Path(
        cityloom("export", "points", "--format", "json").strip().removeprefix("file:")
    )
    assert (
        sum(len(path.read_text().splitlines()) for path in export_dir.glob("*.json"))
        == 77
    )
    assert "r2_score" in cityloom(
        "train", "linear_regression", "points", "--id", "resale_id"
    )


def test_loads_report_steps_and_exit_nonzero_on_failure(cityloom, tmp_path):
    source_arg = f"energy={write_delivery_csv(tmp_path, 'energy')}"
    assert "energy: completed: 1 rows" in cityloom("load", source_arg)
    assert "yearly: completed: 2 rows" in cityloom(
        "refresh", source_arg, "--only", "energy", "--via-messages"
    )
    assert "towns: skipped" in cityloom("refresh", source_arg, status=1)
    assert "energy_elt" in cityloom("history", "runs")


def test_ingest_runs_sql_models_on_arbitrary_file(cityloom, tmp_path):
    (tmp_path / "things.csv").write_text("size\n1\n2\n")
    (tmp_path / "models.json").write_text(
        json.dumps([{"name": "large", "query": "SELECT * FROM things WHERE size > 1"}])
    )
    assert "large: completed: 1 rows" in cityloom(
        "ingest",
        tmp_path / "things.csv",
        "things",
        "--models",
        tmp_path / "models.json",
    )


def test_parses_timestamps_and_durations_by_parameter_type(cityloom, sample_dir):
    assert "station_count" not in cityloom(
        "run", "event_window_process", "--data", sample_dir, "--set", "now=2001-01-01"
    )
    assert "price_spike" in cityloom(
        "run", "event_alerts_stream", "--data", sample_dir, "--set", "lateness=2h"
    )


def test_rejected_query_exits_with_error_message(cityloom, capsys):
    with pytest.raises(SystemExit, match="2"):
        cityloom("sql", "DROP TABLE things")
    assert "Only a single read query" in capsys.readouterr().err


def test_ingests_counts_profiles_clusters_and_forecasts_arbitrary_file(
    cityloom, warehouse, tmp_path
):
    records = [
        f"2024-01-0{day},{'bus' if day % 2 else 'flat'},t{day % 2},{day % 3},{2 * day}"
        for day in range(1, 10)
    ]
    (tmp_path / "visits.csv").write_text(
        "\n".join(["visit_date,text,topic,gate,visitors", *records])
    )
    cityloom("ingest", tmp_path / "visits.csv", "visits")
    assert "|    visits|          1|        9|" in cityloom("tables")
    cityloom("profile")
    assert (
        warehouse.read("profile_columns")
        .filter("column_name = 'visitors'")
        .first()
        .median
        == 10
    )
    assert "silhouette_score" in cityloom("train", "kmeans", "visits")
    cityloom("train", "linear_trend", "visits")
    assert warehouse.read("visits_linear_trend").filter(
        "period IS NULL"
    ).first().predicted == pytest.approx(20)
    assert "needs 10 points" in cityloom(
        "train", "sma_forecast", "visits", "--window", 9, status=1
    )
    assert "confidence" in cityloom("classify", "visits", "text", "--fit", "visits")


def test_upload_and_train_use_default_table(cityloom, warehouse, tmp_path):
    (tmp_path / "sales.csv").write_text(
        "period,amount\n01/02/2024,1\n02/02/2024,2\n01/03/2024,3\n"
    )
    assert "loaded" in cityloom("upload", tmp_path / "sales.csv")
    assert "No stored table suits" in cityloom("train", "linear_trend", status=1)
    cityloom("train", "linear_trend", "--date-format", "dd/MM/yyyy")
    assert warehouse.read("uploaded_data_linear_trend").filter(
        "period IS NULL"
    ).first().predicted == pytest.approx(4)
