"""End-to-end CLI tests, from input files to saved results. All posts and people are synthetic."""

import csv
import json
from collections import Counter
from itertools import count
from pathlib import Path

import pytest
from pyspark.errors import SparkRuntimeException

from tallygrove.cli import main
from tallygrove.spec import CENSUS
from tests.awkward import MONDAY, make_census_line, make_census_lines, write_rows
from tests.support import assert_rows_equal, write_lines

pytestmark = pytest.mark.slow


@pytest.fixture
def run(spark, tmp_path):
    """Run a CLI command and return its saved output rows."""
    run_ids = count()

    def run_command(*args):
        output_path = str(tmp_path / f"output-{next(run_ids)}")
        main([*map(str, args), "--output", output_path])
        return spark.read.parquet(output_path).collect()

    return run_command


@pytest.fixture
def notes(tmp_path):
    write_lines(tmp_path / "notes" / "a.txt", ["\ufeffThe cat, the CAT\rcat", ""])
    return write_lines(tmp_path / "notes" / "b.txt", ["the act\r"])


@pytest.fixture
def train(tmp_path):
    return write_lines(tmp_path / "train" / "a.txt", make_census_lines(seed=1))


@pytest.fixture
def held_out(tmp_path):
    return write_lines(tmp_path / "test" / "a.txt", make_census_lines(seed=2))


def read_report(report_dir: Path) -> list[dict]:
    (csv_path,) = report_dir.glob("*.csv")
    with csv_path.open(newline="") as csv_file:
        return list(csv.DictReader(csv_file))


def test_text_commands(run, notes, tmp_path):
    letters = [("t", 7, 1), ("a", 4, 2), ("c", 4, 3), ("e", 3, 4), ("h", 3, 5)]
    assert_rows_equal(run("letters", notes), letters)
    assert_rows_equal(run("words", notes, "--top", 2), [("cat", 3, 1), ("the", 3, 2)])
    assert_rows_equal(
        run("bigrams", notes), [("the cat", 2, 1), ("cat the", 1, 2), ("the act", 1, 3)]
    )
    assert_rows_equal(run("content-words", notes), [("cat", 3, 1), ("act", 1, 2)])
    stop_words_path = write_lines(tmp_path / "stop" / "list.txt", ["cat", "act"])
    assert_rows_equal(
        run("content-words", notes, "--stop-words", stop_words_path), [("the", 3, 1)]
    )


def test_results_are_printed_without_output_option(spark, notes, capsys):
    main(["words", notes, "--top", "1"])
    assert "|cat |3    |1   |" in capsys.readouterr().out


def test_text_report_overwrites_previous_report(spark, run, notes, train, tmp_path):
    for source in (train, notes):
        top_rows = run("text-report", source, tmp_path / "report")
    for report in ("letters", "words", "bigrams", "content_words"):
        saved_df = spark.read.parquet(str(tmp_path / "report" / report))
        assert_rows_equal(
            saved_df, [row[1:3] for row in top_rows if row.report == report]
        )


def test_merge_load_is_idempotent(run, tmp_path):
    write_rows(tmp_path / "load.parquet", "post_lines", [(1, 1, None, MONDAY, "go go")])
    for _ in range(2):
        words = run(
            "merge-load", tmp_path / "load.parquet", "january", tmp_path / "store"
        )
    assert_rows_equal(words, [("go", 2, MONDAY.date(), MONDAY.date())])


def test_validate_accepts_or_rejects_every_non_blank_line(
    spark, run, train, held_out, tmp_path
):
    for source in (held_out, train):
        rejected_rows = run("validate", source, tmp_path / "checked")
    accepted_df = spark.read.parquet(str(tmp_path / "checked" / "accepted"))
    assert accepted_df.columns == ["line_id", *CENSUS.names]
    n_lines = sum(1 for line in make_census_lines(seed=1) if line and line.strip(" "))
    assert accepted_df.count() + len(rejected_rows) == n_lines


def test_prepare_numbered_files_with_custom_spec(run, tmp_path):
    fields = {"town": "categorical", "rooms": "numeric", "sold": "label"}
    (tmp_path / "spec.json").write_text(
        json.dumps({"fields": fields, "delimiter": "\t"})
    )
    lines = ["  1\tY\t2\tno", "2\tY\t3\tno", "3\tX\t4\tyes", "4\t"]
    train_path = write_lines(tmp_path / "a" / "f", lines)
    test_path = write_lines(
        tmp_path / "b" / "f", ["7\tX\t5\tyes", "", "8\tZ\t6\tyes", "9\tbanner"]
    )
    args = [
        "prepare",
        train_path,
        test_path,
        "--numbered",
        "--spec",
        tmp_path / "spec.json",
    ]
    expected = [("train", 1, 2.0, 0.0, 0.0), ("train", 2, 3.0, 0.0, 0.0)]
    expected += [("train", 3, 4.0, 1.0, 1.0), ("test", 7, 5.0, 1.0, 1.0)]
    assert_rows_equal(run(*args), [*expected, ("test", 8, 6.0, 2.0, 1.0)])
    with pytest.raises(SparkRuntimeException, match="too_few_fields: banner"):
        run(*args, "--on-malformed", "error")


def test_tune_and_search_with_custom_grid(run, train, held_out, tmp_path):
    grid_args = [
        "--family",
        "boosting",
        "--grid",
        '{"num_rounds": [1, 2], "max_depth": [2]}',
    ]
    rows = run("tune", train, held_out, *grid_args)
    (best,) = [row for row in rows if row.is_best]
    assert len(rows) == 2
    assert min(best.mean_auc, best.test_auc) > 0.8
    assert len(run("search", train, tmp_path / "search", *grid_args)) == 6


def test_importances_and_curves(run, train):
    importances = sorted(run("importances", train), key=lambda row: row.rank)
    assert [row.feature for row in importances[:2]] == ["marital_status", "age"]
    assert all(CENSUS.features[row.slot] == row.feature for row in importances)
    assert sum(row.importance for row in importances) == pytest.approx(1)
    points = run("curves", train)
    assert {point.max_f_measure for point in points} == {
        max(p.f_measure for p in points)
    }
    assert [point[3:8] for point in points if point.threshold is None] == [
        (0, 0, 0, 0, 0)
    ]
    assert points[0].auc > 0.9


def test_study_saves_reports_matching_its_output(run, train, held_out, tmp_path):
    grids = {
        "forest": {"num_trees": [3, 6]},
        "boosting": {"num_rounds": [1], "max_depth": [1, 2]},
    }
    rows = run(
        "study", train, held_out, tmp_path / "report", "--grids", json.dumps(grids)
    )
    assert all(
        row.n_test == row.tp + row.fp + row.fn + row.tn and row.auc > 0.8
        for row in rows
    )
    saved_rows = read_report(tmp_path / "report" / "comparison")
    assert {(r["model"], float(r["auc"])) for r in saved_rows} == {
        (r.model, r.auc) for r in rows
    }
    best_params = {
        (r["model"], r["param"]) for r in read_report(tmp_path / "report/best_params")
    }
    assert best_params == {("forest", "num_trees"), ("boosting", "max_depth")}
    assert len(read_report(tmp_path / "report" / "importances")) == 2 * 14

    curves = read_report(tmp_path / "report" / "curves")
    for row in rows:
        scored = run(
            "score", held_out, tmp_path / "report" / "models" / row.model, "--labelled"
        )
        counts = Counter((record.label, record.prediction) for record in scored)
        assert (row.tp, row.fp, row.fn, row.tn) == (
            counts[1, 1],
            counts[0, 1],
            counts[1, 0],
            counts[0, 0],
        )
        thresholds = [
            point["threshold"] for point in curves if point["model"] == row.model
        ]
        assert thresholds.count("") == 1
        assert sorted(map(float, filter(None, thresholds))) == sorted(
            {r.score for r in scored}
        )


def test_nodes_and_explain_on_tuned_forest(run, train, held_out, tmp_path):
    model_path = tmp_path / "model"
    run(
        "tune",
        train,
        held_out,
        "--grid",
        '{"num_trees": [3]}',
        "--save-model",
        model_path,
    )
    roots = [node for node in run("nodes", model_path) if node.node_no == 1]
    rows = run(
        "explain",
        write_lines(tmp_path / "new" / "a.txt", [make_census_line(False)]),
        model_path,
    )
    assert rows[0].base == pytest.approx(sum(n.n_pos / n.n_records for n in roots) / 3)
    assert rows[0].score == pytest.approx(
        rows[0].base + sum(row.contribution for row in rows)
    )


def test_classify_with_custom_target(spark, run, train, held_out, tmp_path):
    rows = run(
        "classify", train, held_out, tmp_path / "classes", "--target", "marital_status"
    )
    saved_rows = spark.read.parquet(str(tmp_path / "classes")).collect()
    confusion_counts = Counter(
        (row.true_class, row.predicted_class) for row in saved_rows
    )
    assert {row[:2]: row["count"] for row in rows if row["count"]} == confusion_counts


def test_trained_model_gives_same_scores_in_batch_and_streaming(run, train, tmp_path):
    model_path = tmp_path / "model"
    run(
        "train",
        train,
        model_path,
        "--family",
        "boosting",
        "--settings",
        '{"num_rounds": 2}',
    )
    lines = [
        make_census_line(False, marital_status=status)
        for status in ("Single", "Wedded")
    ]
    batch_rows = run(
        "score",
        write_lines(tmp_path / "new" / "a.txt", [*lines, "# banner"]),
        model_path,
    )
    assert {row.marital_status: row.prediction for row in batch_rows} == {
        "Single": 0,
        "Wedded": 1,
    }
    messages = [(i, i, MONDAY, MONDAY, line) for i, line in enumerate(lines)]
    write_rows(tmp_path / "inbox" / "a.parquet", "census_intake", messages)
    stream_rows = run(
        "stream-scores", tmp_path / "inbox", tmp_path / "state", model_path
    )
    assert {row.score for row in stream_rows} == {row.score for row in batch_rows}


@pytest.mark.parametrize(
    ("command", "table", "row"),
    [
        ("stream-words", "post_lines", (1, 1, MONDAY, MONDAY, "go go")),
        ("stream-bigrams", "post_lines", (1, 1, MONDAY, MONDAY, "go go")),
        ("stream-top-words", "post_lines", (1, 1, MONDAY, MONDAY, "the go")),
        (
            "stream-records",
            "census_intake",
            (1, 1, MONDAY, MONDAY, make_census_line(False)),
        ),
        (
            "stream-unseen",
            "census_intake",
            (1, 1, MONDAY, MONDAY, make_census_line(False, sex="X")),
        ),
        ("stream-metrics", "model_scores", (1, "m", 1, 0, MONDAY, 1.0, 0.7, 1.0)),
    ],
)
def test_stream_commands(run, train, tmp_path, command, table, row):
    write_rows(tmp_path / "inbox" / "a.parquet", table, [row])
    extra_args = [train] if command == "stream-unseen" else []
    assert len(run(command, tmp_path / "inbox", tmp_path / "state", *extra_args)) == 1


def test_query_command_runs_named_query(run, awkward_dir):
    assert ("prior", 0.5) in {
        (row.model, row.auc) for row in run("query", "roc_auc", awkward_dir)
    }
