"""Command-line interface with one subcommand per job."""

import inspect
import json
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from tallygrove.jobs import classification, preparation, text, word_store
from tallygrove.models import anatomy, ensembles
from tallygrove.models.classifier import Classifier
from tallygrove.models.inspection import get_model_params
from tallygrove.models.resumable import resume_grid_search
from tallygrove.models.tuning import METRICS, CrossValidation
from tallygrove.plans import census, models, score_log
from tallygrove.plans import text as text_plans
from tallygrove.session import session_builder
from tallygrove.sources.sinks import write_table
from tallygrove.sources.stop_words import load_builtin_stop_words, read_stop_words_file
from tallygrove.sources.storage import read_file
from tallygrove.sources.tables import spread
from tallygrove.sources.text_files import read_lines_with_ids, read_lines, read_records
from tallygrove.spec import CENSUS, TableSpec
from tallygrove.streaming import intake, posts
from tallygrove.streaming.feed import StreamJob
from tallygrove.streaming.score_log import DailyModelMetrics

Command = Callable[[SparkSession, Namespace], DataFrame]

_DEFAULT_SETTINGS = {
    "forest": ensembles.DEFAULT_FOREST,
    "boosting": ensembles.DEFAULT_BOOSTING,
}
QUERIES = {
    name: func
    for module in (text_plans, census, models, score_log)
    for name, func in inspect.getmembers(module, inspect.isfunction)
    if func.__module__ == module.__name__ and not name.startswith("_")
}

_ARGUMENT_SPECS = {
    "input": {"help": "a text file, folder or glob"},
    "train": {"help": "the training files"},
    "test": {"help": "the test files"},
    "report": {"help": "the folder for the saved tables; earlier ones are replaced"},
    "model": {"help": "the folder of a saved model"},
    "predictions": {
        "help": "the folder for each test record's classes; earlier ones are replaced"
    },
    "load": {"help": "a Parquet table with received_at and value"},
    "load_name": {"help": "the name under which the load is recorded"},
    "inbox": {"help": "the folder in which Parquet files arrive"},
    "state": {"help": "the folder that holds this job's tables and progress"},
    "name": {
        "choices": sorted(QUERIES),
        "metavar": "name",
        "help": "one of %(choices)s",
    },
    "data_dir": {"help": "the folder of Parquet tables"},
    "--top": {"type": int, "help": "the number of rows wanted (default: %(default)s)"},
    "--language": {"default": "english", "help": "which of Spark's stop lists to use"},
    "--stop-words": {"help": "a text file with one stop word per line, to use instead"},
    "--spec": {"help": "a JSON table spec (default: the census layout)"},
    "--on-malformed": {"choices": ["drop", "error"], "default": "drop"},
    "--numbered": {
        "action": "store_true",
        "help": "each line starts with its id and a tab",
    },
    "--labelled": {
        "action": "store_true",
        "help": "the lines hold the label field too",
    },
    "--target": {"help": "a categorical field to predict instead of the spec's label"},
    "--save-model": {
        "help": "save the winner in this folder, in place of an earlier model"
    },
    "--family": {"choices": list(_DEFAULT_SETTINGS), "default": "forest"},
    "--settings": {
        "type": json.loads,
        "default": {},
        "help": 'such as {"max_depth": 6}',
    },
    "--grid": {
        "type": json.loads,
        "help": 'such as {"num_trees": [10, 50], "max_depth": [4, 6]}',
    },
    "--grids": {
        "type": json.loads,
        "default": {},
        "help": "a --grid for each family, by name",
    },
    "--metric": {"choices": METRICS, "default": "auc"},
    "--interval": {"help": 'keep running, with a batch every "1 minute" or the like'},
    "--max-batch-bytes": {
        "type": int,
        "help": "cut a backlog into batches of this size",
    },
    "--partitions": {
        "type": int,
        "help": "of shuffles and state; fixed by the first run",
    },
    "--output": {
        "help": "save the whole result here instead of showing its first rows"
    },
    "--format": {"choices": ["parquet", "csv", "json", "orc"], "default": "parquet"},
}
_STOP_WORD_ARGS = ("--language", "--stop-words")
_PARSING_ARGS = ("--spec", "--on-malformed")
_SEARCH_ARGS = ("--family", "--grid", "--metric")
_STREAM_ARGS = ("inbox", "state", "--interval", "--max-batch-bytes", "--partitions")

_MAX_DISPLAY_ROWS = 100

_parser = ArgumentParser(prog="tallygrove")
_subparsers = _parser.add_subparsers(required=True, metavar="command")


def _register_command(
    name: str, *arg_names: str, **defaults
) -> Callable[[Command], Command]:
    """Register a subcommand, using the decorated function's docstring as its help text."""

    def decorator(func: Command) -> Command:
        parser = _subparsers.add_parser(
            name, help=func.__doc__, description=func.__doc__
        )
        for arg_name in (*arg_names, "--output", "--format"):
            parser.add_argument(arg_name, **_ARGUMENT_SPECS[arg_name])
        parser.set_defaults(command=func, **defaults)
        return func

    return decorator


def _load_stop_words(spark: SparkSession, args: Namespace) -> DataFrame:
    if args.stop_words:
        return read_stop_words_file(spark, args.stop_words)
    return load_builtin_stop_words(spark, args.language)


def _load_spec(spark: SparkSession, args: Namespace) -> TableSpec:
    return TableSpec.from_json(read_file(spark, args.spec)) if args.spec else CENSUS


def _get_parsing_options(spark: SparkSession, args: Namespace) -> dict:
    return {"spec": _load_spec(spark, args), "on_malformed": args.on_malformed}


def _build_settings(args: Namespace) -> ensembles.Settings:
    (settings,) = ensembles.build_param_grid(
        _DEFAULT_SETTINGS[args.family],
        **{name: [value] for name, value in args.settings.items()},
    )
    return settings


def _build_grid(family: str, param_values: dict | None) -> Sequence[ensembles.Settings]:
    if param_values:
        return ensembles.build_param_grid(_DEFAULT_SETTINGS[family], **param_values)
    return classification.STUDY_GRIDS[family]


def _run_stream(job: StreamJob, args: Namespace) -> DataFrame:
    return job.catch_up(
        args.inbox,
        interval=args.interval,
        max_batch_bytes=args.max_batch_bytes,
        partitions=args.partitions,
    )


@_register_command("letters", "input")
def _letters(spark, args):
    """Count the letters a to z."""
    return text.compute_letter_frequency(spark, args.input)


@_register_command("words", "input", "--top", top=30)
def _words(spark, args):
    """Find the most frequent words."""
    return text.compute_word_frequency(spark, args.input, args.top)


@_register_command("bigrams", "input", "--top", top=30)
def _bigrams(spark, args):
    """Find the most frequent pairs of adjacent words."""
    return text.compute_bigram_frequency(spark, args.input, args.top)


@_register_command("content-words", "input", "--top", *_STOP_WORD_ARGS, top=20)
def _content_words(spark, args):
    """Find the most frequent words that are not stop words."""
    return text.get_top_content_words(
        spark, args.input, _load_stop_words(spark, args), args.top
    )


@_register_command("text-report", "input", "report", *_STOP_WORD_ARGS)
def _text_report(spark, args):
    """Save all four frequency tables."""
    lines = read_lines(spark, args.input)
    return text.build_frequency_report(
        lines, _load_stop_words(spark, args), args.report
    )


@_register_command("merge-load", "load", "load_name", "state")
def _merge_load(spark, args):
    """Merge a batch of lines into the word-count table, unless it was already applied."""
    store = word_store.open_word_store(spark, args.state)
    word_store.merge_load(store, args.load_name, spread(spark.read.parquet(args.load)))
    return store.read()


@_register_command("validate", "input", "report", "--spec", "--numbered")
def _validate(spark, args):
    """Validate delimited lines and split them into accepted and rejected tables."""
    lines = read_lines_with_ids(spark, args.input, args.numbered)
    return preparation.quarantine(lines, _load_spec(spark, args), args.report)


@_register_command("prepare", "train", "test", "--numbered", *_PARSING_ARGS)
def _prepare(spark, args):
    """Encode training and test files as a single numeric table."""
    return preparation.prepare_files(
        spark,
        args.train,
        args.test,
        numbered=args.numbered,
        **_get_parsing_options(spark, args),
    )


@_register_command(
    "tune", "train", "test", "--save-model", *_SEARCH_ARGS, *_PARSING_ARGS
)
def _tune(spark, args):
    """Run a cross-validated grid search and evaluate the best model on the test files."""
    grid = _build_grid(args.family, args.grid)
    options = {"model_path": args.save_model, **_get_parsing_options(spark, args)}
    return classification.tune_on_files(
        spark, args.train, args.test, grid, args.metric, **options
    )


@_register_command(
    "search", "train", "state", "--numbered", *_SEARCH_ARGS, *_PARSING_ARGS
)
def _search(spark, args):
    """Run a cross-validated grid search, resuming from any saved progress."""
    spec = _load_spec(spark, args)
    records = read_records(spark, args.train, spec, args.on_malformed, args.numbered)
    grid = _build_grid(args.family, args.grid)
    return resume_grid_search(
        records, CrossValidation(spec, args.metric), grid, args.state
    )


@_register_command("importances", "train", *_PARSING_ARGS)
def _importances(spark, args):
    """Rank features by their importance in a tuned random forest."""
    return classification.rank_features(
        spark, args.train, **_get_parsing_options(spark, args)
    )


@_register_command("curves", "train", *_PARSING_ARGS)
def _curves(spark, args):
    """Compute training-set ROC and F-measure curves for a default random forest."""
    return classification.compute_training_curves(
        spark, args.train, **_get_parsing_options(spark, args)
    )


@_register_command("study", "train", "test", "report", "--grids", *_PARSING_ARGS)
def _study(spark, args):
    """Tune and compare a random forest and boosted trees, then save the best models and reports."""
    grids = {
        family: _build_grid(family, args.grids.get(family))
        for family in _DEFAULT_SETTINGS
    }
    return classification.run_study(
        spark,
        args.train,
        args.test,
        args.report,
        grids,
        **_get_parsing_options(spark, args),
    )["comparison"]


@_register_command("train", "train", "model", "--family", "--settings", *_PARSING_ARGS)
def _train(spark, args):
    """Fit one model and save it in a new folder."""
    settings = _build_settings(args)
    classifier = classification.fit_on_files(
        spark, args.train, settings, **_get_parsing_options(spark, args)
    )
    classifier.save(spark, args.model)
    return get_model_params(spark, classifier)


@_register_command(
    "score", "input", "model", "--numbered", "--labelled", "--on-malformed"
)
def _score(spark, args):
    """Score input records with a saved model."""
    return classification.score_files(
        spark, args.input, args.model, args.on_malformed, args.numbered, args.labelled
    )


@_register_command("nodes", "model")
def _nodes(spark, args):
    """List every node of a saved random forest."""
    return anatomy.get_tree_nodes(spark, Classifier.load(spark, args.model))


@_register_command("explain", "input", "model", "--numbered", "--on-malformed")
def _explain(spark, args):
    """Compute feature contributions to a saved random forest's score for each unlabelled record."""
    forest = Classifier.load(spark, args.model)
    spec = forest.spec.unlabelled()
    records = read_records(spark, args.input, spec, args.on_malformed, args.numbered)
    return anatomy.compute_feature_contributions(forest, records, ["line_id"])


@_register_command(
    "export", "train", "test", "model", "--family", "--settings", *_PARSING_ARGS
)
def _export(spark, args):
    """Fit and save a standard Spark ML pipeline, then score the test files with it."""
    options = _get_parsing_options(spark, args)
    train_df, test_df = (
        read_records(spark, path, **options) for path in (args.train, args.test)
    )
    return classification.export_portable_model(
        train_df, test_df, args.model, options["spec"], _build_settings(args)
    )


@_register_command(
    "classify",
    "train",
    "test",
    "predictions",
    "--target",
    "--settings",
    *_PARSING_ARGS,
    family="forest",
)
def _classify(spark, args):
    """Fit a multiclass random forest and evaluate it on the test files."""
    return classification.classify_files(
        spark,
        args.train,
        args.test,
        output_path=args.predictions,
        target=args.target,
        settings=_build_settings(args),
        **_get_parsing_options(spark, args),
    )


@_register_command("query", "name", "data_dir")
def _query(spark, args):
    """Run a named query on a folder of Parquet tables."""
    return QUERIES[args.name](spark, args.data_dir)


@_register_command("stream-words", *_STREAM_ARGS)
def _stream_words(spark, args):
    """Update word counts incrementally as post lines arrive."""
    return _run_stream(posts.WordCounts(spark, args.state), args)


@_register_command("stream-bigrams", *_STREAM_ARGS)
def _stream_bigrams(spark, args):
    """Update bigram counts incrementally from deduplicated post lines."""
    return _run_stream(posts.BigramCounts(spark, args.state), args)


@_register_command("stream-top-words", *_STREAM_ARGS, "--top", *_STOP_WORD_ARGS, top=20)
def _stream_top_words(spark, args):
    """Update each day's top content words incrementally."""
    return _run_stream(
        posts.DailyTopWords(spark, args.state, _load_stop_words(spark, args), args.top),
        args,
    )


@_register_command("stream-records", *_STREAM_ARGS, "--spec")
def _stream_records(spark, args):
    """Upsert the latest valid version of each incoming record."""
    return _run_stream(
        intake.RecordUpsert(spark, args.state, _load_spec(spark, args)), args
    )


@_register_command("stream-scores", *_STREAM_ARGS, "model")
def _stream_scores(spark, args):
    """Score each incoming message once with a saved model."""
    return _run_stream(intake.MessageScoring(spark, args.state, args.model), args)


@_register_command("stream-unseen", *_STREAM_ARGS, "train", "--spec")
def _stream_unseen(spark, args):
    """Monitor incoming messages for categories not seen in the training data."""
    spec = _load_spec(spark, args)
    train_df = read_records(spark, args.train, spec)
    return _run_stream(intake.UnseenCategories(spark, args.state, train_df, spec), args)


@_register_command("stream-metrics", *_STREAM_ARGS)
def _stream_metrics(spark, args):
    """Track each model's daily metrics as its scoring log arrives."""
    return _run_stream(DailyModelMetrics(spark, args.state), args)


def main(argv: Sequence[str] | None = None) -> None:
    args = _parser.parse_args(argv)
    result = args.command(session_builder().getOrCreate(), args)
    if args.output:
        write_table(result, args.output, args.format)
    else:
        result.show(max(_MAX_DISPLAY_ROWS, getattr(args, "top", 0)), truncate=False)
