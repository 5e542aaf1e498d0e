"""End-to-end CLI tests, from capture files to reports and anomalies."""

import json
import random

import pytest

from outskirts.cli import main
from tests import made_up
from tests.results import load_json_lines, read_report_scores

pytestmark = pytest.mark.usefixtures("spark")


@pytest.fixture
def captures(tmp_path):
    rng = random.Random(2)
    train_path = tmp_path / "train.csv"
    test_path = tmp_path / "test.csv"
    lines = [
        made_up.make_line(**made_up.random_record(rng, record_id))
        for record_id in range(400)
    ]
    train_path.write_text("\n".join(lines))
    test_path.write_text(
        "\n".join(
            [lines[0], made_up.make_line(count=2 * 10**9), made_up.make_line(count="?")]
        )
    )
    return str(train_path), str(test_path)


def test_sweep_on_sample_then_list_scores(captures, tmp_path, capsys):
    output_dir = tmp_path / "out"
    main(
        [
            "sweep",
            *captures,
            str(output_dir),
            "--fraction",
            "0.5",
            "--recipes",
            "kmeans_simple",
            "--k",
            "2",
            "3",
        ]
    )
    scores = read_report_scores(output_dir)
    counts = json.loads(next(output_dir.glob("skipped_*/counts.json")).read_text())
    assert set(scores) == {"K-means (2) simple", "K-means (3) simple"}
    assert counts["n_total"] == 400 and 150 < counts["n_sampled"] < 250

    main(["scores", str(output_dir)])
    assert repr(scores["K-means (3) simple"])[:6] in capsys.readouterr().out


def test_train_then_detect(spark, captures, tmp_path):
    detector_path = str(tmp_path / "detector.json")
    output_dir = tmp_path / "out"
    main(["train", captures[0], detector_path, "--k", "3"])
    main(["detect", detector_path, captures[1], str(output_dir)])
    assert [
        record["count"] for record in load_json_lines(output_dir, "anomalies_*_3.json")
    ] == [2 * 10**9]
    assert spark.read.parquet(str(output_dir / "skipped")).count() == 1
    with pytest.raises(FileExistsError):
        main(["train", captures[0], detector_path])


def test_ingest(captures, tmp_path, capsys):
    main(["ingest", captures[1], str(tmp_path / "store")])
    assert "test.csv" in capsys.readouterr().out


def test_jobs_are_listed_and_run_by_name(spark, awkward_dir, tmp_path, capsys):
    main(["jobs"])
    assert "clustering_score" in capsys.readouterr().out
    main(["run", "clustering_score", awkward_dir, "--result", str(tmp_path / "scores")])
    assert spark.read.parquet(str(tmp_path / "scores")).count() == 9
    with pytest.raises(SystemExit, match="writes no files"):
        main(["run", "clustering_score", awkward_dir, "--output", str(tmp_path)])
