"""Tests for streaming jobs with duplicate, late and malformed input and mid-batch failures.

All posts and messages are synthetic.
"""

from datetime import timedelta

import pytest
from pyspark.errors import StreamingQueryException

from tallygrove.models.ensembles import Boosting
from tallygrove.models.training import fit_classifier
from tallygrove.operators.records import parse_records
from tallygrove.plans.inputs import read_training_records
from tallygrove.session import create_small_dataframe
from tallygrove.sources.incremental import IncrementalTable
from tallygrove.spec import CENSUS
from tallygrove.streaming.intake import MessageScoring, RecordUpsert, UnseenCategories
from tallygrove.streaming.posts import BigramCounts, DailyTopWords, WordCounts
from tallygrove.streaming.score_log import DailyModelMetrics
from tests.awkward import MONDAY, make_census_line, write_rows
from tests.support import assert_rows_equal, create_lines_df

TUESDAY = MONDAY + timedelta(days=1)


@pytest.fixture
def feed(tmp_path, monkeypatch):
    """Return `ingest(create_job, table, rows)`, which writes an input file and runs a new job instance.

    `stops` is the number of failures to inject before the final run. Each one kills the job right
    after its next table update, before Spark commits the micro-batch.
    """
    input_dir = tmp_path / "inbox"
    state_dir = str(tmp_path / "state")
    original_apply = IncrementalTable.apply

    def apply_then_fail(table, batch, df):
        if original_apply(table, batch, df):
            raise RuntimeError("stopped on purpose")
        return False

    def ingest(create_job, table, rows, stops=0):
        write_rows(input_dir / f"{len(list(input_dir.glob('*')))}.parquet", table, rows)
        with monkeypatch.context() as patch:
            patch.setattr(IncrementalTable, "apply", apply_then_fail)
            for _ in range(stops):
                with pytest.raises(StreamingQueryException, match="stopped on purpose"):
                    create_job(state_dir).catch_up(str(input_dir))
        job = create_job(state_dir)
        job.catch_up(str(input_dir))
        return job

    return ingest


def make_post(line_id, text, posted_at=MONDAY):
    return line_id, 1, posted_at, TUESDAY, text


def make_message(message_id, record_id, sent_at=MONDAY, **fields):
    received_at = MONDAY + timedelta(hours=message_id)
    return (
        message_id,
        record_id,
        sent_at,
        received_at,
        make_census_line(labelled=False, **fields),
    )


def test_word_counts(spark, feed):
    def create_job(state_dir):
        return WordCounts(spark, state_dir)

    job = feed(create_job, "post_lines", [make_post(1, "a b"), make_post(2, None)])
    assert_rows_equal(job.result(), [("a", 1), ("b", 1)])
    job = feed(
        create_job, "post_lines", [make_post(1, "a b"), make_post(3, "B c")], stops=1
    )
    assert_rows_equal(job.result(), [("a", 2), ("b", 3), ("c", 1)])


def test_catch_up_splits_backlog_into_batches_and_preserves_session_conf(
    spark, tmp_path
):
    for i in range(3):
        write_rows(
            tmp_path / "inbox" / f"{i}.parquet", "post_lines", [make_post(i, "a")] * i
        )
    original_conf = spark.conf.getAll
    job = WordCounts(spark, str(tmp_path / "state"))
    assert_rows_equal(
        job.catch_up(str(tmp_path / "inbox"), max_batch_bytes=1, partitions=2),
        [("a", 3)],
    )
    assert len(job.counts.applied_batches()) == 3
    assert spark.conf.getAll == original_conf


def test_bigram_counts_deduplicate_lines_across_restarts(spark, feed):
    def create_job(state_dir):
        return BigramCounts(spark, state_dir)

    feed(
        create_job,
        "post_lines",
        [make_post(1, "a b")] * 25_000 + [make_post(2, "a b c")],
        stops=1,
    )
    job = feed(
        create_job,
        "post_lines",
        [make_post(1, "a b"), make_post(3, "b c"), make_post(4, None)],
    )
    assert_rows_equal(job.result(), [("a b", 2), ("b c", 2)])


def test_late_post_updates_only_its_event_date(spark, feed):
    def create_job(state_dir):
        return DailyTopWords(
            spark,
            state_dir,
            create_small_dataframe(spark, [("the",)], "word string"),
            top=1,
        )

    initial_posts = [
        make_post(1, "the the the tea tea jam"),
        make_post(2, "egg", TUESDAY),
        make_post(3, "ham", None),
    ]
    feed(create_job, "post_lines", initial_posts)
    feed(create_job, "post_lines", [make_post(4, "jam jam")], stops=2)
    job = feed(create_job, "post_lines", [make_post(5, "the")])
    assert_rows_equal(
        job.result(), [(MONDAY.date(), "jam", 3, 1), (TUESDAY.date(), "egg", 1, 1)]
    )
    assert_rows_equal(
        job.rankings.read().select("word", "revision"), [("jam", 2), ("egg", 1)]
    )


def test_late_duplicate_and_invalid_messages_do_not_overwrite_records(spark, feed):
    def create_job(state_dir):
        return RecordUpsert(spark, state_dir)

    invalid = make_message(4, 7, TUESDAY, age="NaN")
    first_batch = [
        make_message(2, 7, TUESDAY, age=31, sex="?"),
        make_message(3, 8, None),
        invalid,
        invalid,
    ]
    feed(create_job, "census_intake", first_batch)
    second_batch = [
        make_message(5, 7),
        make_message(6, 7, None),
        make_message(1, 8, age=50),
        make_message(7, None),
        invalid,
    ]
    job = feed(
        create_job,
        "census_intake",
        [*second_batch, (8, 9, None, MONDAY, None)],
        stops=2,
    )
    assert_rows_equal(
        job.result().select("record_id", "message_id", "age", "sex"),
        [(7, 2, 31.0, None), (8, 1, 50.0, "F")],
    )
    assert_rows_equal(
        job.quarantine.read().select("message_id", "reason"),
        [(4, "bad_number"), (7, "no_record_id"), (8, "too_few_fields")],
    )


def test_messages_are_scored_once_and_match_batch_predictions(
    spark, feed, awkward_dir, tmp_path
):
    classifier = fit_classifier(
        read_training_records(spark, awkward_dir), CENSUS, Boosting(2, 3)
    )
    classifier.save(spark, str(tmp_path / "model"))

    def create_job(state_dir):
        return MessageScoring(spark, state_dir, str(tmp_path / "model"))

    valid = [
        make_message(0, 7, marital_status="Wedded"),
        make_message(1, None),
        make_message(2, 7, race="New"),
    ]
    invalid = make_message(3, 8, age="")
    feed(create_job, "census_intake", [*valid[:2], valid[0], invalid], stops=2)
    job = feed(create_job, "census_intake", [*valid[1:], invalid])

    records_df = parse_records(
        create_lines_df(spark, [m[-1] for m in valid]), CENSUS.unlabelled()
    )
    expected = classifier.predict(records_df, ["line_id"]).collect()
    assert {row.prediction for row in expected} == {0.0, 1.0}
    assert_rows_equal(job.result().drop("record_id"), expected)
    assert_rows_equal(job.quarantine.read().select("message_id"), [(3,)])


def test_unseen_categories(spark, feed):
    training_df = parse_records(create_lines_df(spark, [make_census_line()]), CENSUS)

    def create_job(state_dir):
        return UnseenCategories(spark, state_dir, training_df)

    duplicate = make_message(5, 1, race="New", sex="?")
    feed(
        create_job,
        "census_intake",
        [duplicate, make_message(6, 2, race="Invalid", age="?")],
        stops=1,
    )
    job = feed(
        create_job,
        "census_intake",
        [duplicate, make_message(2, None, race="New", education="")],
    )
    hour_2, hour_5 = (MONDAY + timedelta(hours=hours) for hours in (2, 5))
    assert_rows_equal(
        job.result(),
        [("race", "New", 2, hour_2, hour_5), ("education", "", 1, hour_2, hour_2)],
    )


def test_daily_model_metrics(spark, feed):
    def create_job(state_dir):
        return DailyModelMetrics(spark, state_dir)

    def make_score(scored_at, label, prediction):
        return 1, "m", 1, 0, scored_at, label, None, prediction

    feed(
        create_job,
        "model_scores",
        [make_score(MONDAY, 1, 1), make_score(TUESDAY, 0, 0), make_score(None, 1, 1)],
    )
    job = feed(
        create_job,
        "model_scores",
        [make_score(MONDAY, 0, 1), make_score(MONDAY, -1, 1)],
        stops=1,
    )
    assert_rows_equal(
        job.result(),
        [
            ("m", MONDAY.date(), 1, 1, 0, 0, 0.5, 2 / 3),
            ("m", TUESDAY.date(), 0, 0, 0, 1, 1.0, 0.0),
        ],
    )
