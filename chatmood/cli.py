"""Command-line interface. Each command is a thin wrapper around one job or query."""

import argparse
import logging
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from chatmood.jobs import exports, imports, ingest, merge, study
from chatmood.jobs.user_store import UserProfileStore
from chatmood.models import training
from chatmood.models.linear import word_weight_classifier
from chatmood.models.scoring import (
    Classifier,
    Scorer,
    as_scorer,
    baseline_scorer,
    with_sentiment,
)
from chatmood.models.transformer import transformer_classifier
from chatmood.operators.parsing import extract_messages, parse_emote_lists
from chatmood.operators.vocabulary import Vocabulary
from chatmood.plans.analysis import analyze
from chatmood.plans.catalog import named_queries
from chatmood.plans.dataset import Inputs, MissingInputError
from chatmood.session import build_session
from chatmood.sources.logs import HiddenLogFilesError, LogFolder, stream_log_folder
from chatmood.sources.results import MissingColumnsError, write_json_lines
from chatmood.sources.side_files import read_emote_lists
from chatmood.streaming.messages import DistinctMessages, ScoredMessages
from chatmood.streaming.sessions import ChatSessions
from chatmood.streaming.totals import (
    ChannelStats,
    ChannelWindows,
    EmoteSentiment,
    RepetitiveUsers,
)

Arguments = argparse.Namespace
Command = Callable[[SparkSession, Arguments], DataFrame | None]

USAGE_ERRORS = (
    FileExistsError,
    NotADirectoryError,
    HiddenLogFilesError,
    MissingColumnsError,
    MissingInputError,
)
REPORTS = {
    "channel-ranking": exports.export_channel_ranking,
    "emote-ranking": exports.export_emote_ranking,
    "users-without-ids": exports.export_users_without_ids,
}
LIVE_TABLES = {
    "messages": lambda spark, args: ScoredMessages(
        spark, args.table_dir, _scorer(spark, args)
    ),
    "distinct-messages": lambda spark, args: DistinctMessages(spark, args.table_dir),
    "channels": lambda spark, args: ChannelStats(
        spark, args.table_dir, _scorer(spark, args)
    ),
    "windows": lambda spark, args: ChannelWindows(
        spark, args.table_dir, _scorer(spark, args)
    ),
    "sessions": lambda spark, args: ChatSessions(
        spark, args.table_dir, _scorer(spark, args)
    ),
    "repetitive-users": lambda spark, args: RepetitiveUsers(spark, args.table_dir),
    "emotes": lambda spark, args: EmoteSentiment(
        spark, args.table_dir, _scorer(spark, args), _vocabulary(spark, args)
    ),
}


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> None:
    """Run a command, then show the resulting DataFrame or write it to Parquet."""
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(levelname)s %(message)s")
    logging.getLogger("chatmood").setLevel(logging.INFO)
    spark = spark or build_session(
        args.master, dict(setting.split("=", 1) for setting in args.conf)
    )
    try:
        result = args.command(spark, args)
    except USAGE_ERRORS as error:
        raise SystemExit(str(error)) from error
    if result is None:
        return
    if args.output:
        result.write.parquet(args.output)
    else:
        result.show(args.rows, truncate=60)


def _run_query(spark: SparkSession, args: Arguments) -> DataFrame:
    """Run a ready-made query on a log folder, an ingested table or a folder of Parquet tables."""
    inputs = Inputs(
        args.data_dir,
        log_dir=args.logs,
        message_table=args.messages,
        metadata_path=args.metadata,
        emote_lists_path=args.emote_lists,
        classifier=(
            _load_classifier(spark, args)
            if args.word_weights or args.trained or args.transformer
            else None
        ),
        scorer=baseline_scorer() if args.baseline else None,
        escaped_names=args.escaped_names,
        multi_line=args.multi_line,
    )
    return analyze(spark, args.query, inputs, args.keep)


def _merge_logs(spark: SparkSession, args: Arguments) -> None:
    """Merge each channel's log files into one ordered log."""
    merge.merge_channel_logs(spark, args.log_dir, args.merged_dir, args.escaped_names)


def _ingest(spark: SparkSession, args: Arguments) -> None:
    """Parse, pseudonymize and score a log folder into a message table."""
    ingest.ingest_chat_logs(
        spark, args.log_dir, args.table_dir, _scorer(spark, args), args.escaped_names
    )


def _load_new(spark: SparkSession, args: Arguments) -> DataFrame:
    """Score the log files that an archive does not have yet, and list the archive's files."""
    archive = ingest.MessageArchive(spark, args.archive_dir, args.escaped_names)
    archive.load(args.log_dir, _scorer(spark, args), args.run)
    return archive.files()


def _merge_users(spark: SparkSession, args: Arguments) -> DataFrame:
    """Merge one delivery of logs into stored user profiles."""
    store = UserProfileStore(spark, args.store_dir)
    store.merge(
        args.delivery, with_sentiment(_messages(spark, args), _scorer(spark, args))
    )
    return store.profiles()


def _run_study(spark: SparkSession, args: Arguments) -> DataFrame:
    """Run the whole study: leaderboards and correlations."""
    result = study.Study.from_files(
        spark,
        _get_study_files(args),
        _scorer(spark, args),
        args.max_files,
        args.first_word,
    )
    result.preview()
    if args.export:
        exports.export_study_tables(result, f"{args.export}/csv").show()
        exports.write_chart_inputs(
            result.channels, result.emotes, result.users, f"{args.export}/charts"
        )
        for name, table in {
            "channels": result.channels,
            "emotes": result.emotes,
            "users": result.users,
        }.items():
            write_json_lines(table, f"{args.export}/json/{name}")
    return result.findings()


def _dry_run_study(spark: SparkSession, args: Arguments) -> DataFrame:
    """Dry-run the study on the first log files, without a model."""
    return study.run_trial(spark, _get_study_files(args), args.max_files)


def _publish_report(spark: SparkSession, args: Arguments) -> DataFrame:
    """Convert JSON Lines results into a CSV report."""
    return REPORTS[args.report](spark, args.json, args.csv_dir)


def _import_results(spark: SparkSession, args: Arguments) -> DataFrame:
    """Load results that other tools wrote, and report the sources that lack a column."""
    sources = [
        imports.ResultSource(args.kind, path, is_json=path in args.json)
        for path in args.json + args.csv
    ]
    return imports.import_results(spark, sources)[0]


def _compute_chart_data(spark: SparkSession, args: Arguments) -> DataFrame:
    """Compute the numbers behind the study's charts from exported results."""
    return exports.distribution_report(spark, args.results_dir)


def _stream_logs(spark: SparkSession, args: Arguments) -> DataFrame:
    """Keep a live table current as log files arrive."""
    table = LIVE_TABLES[args.table](spark, args)
    lines = stream_log_folder(
        spark, args.log_dir, args.files_per_batch, escaped_names=args.escaped_names
    )
    if args.once:
        table.catch_up(lines)
    else:
        table.wait(table.start(lines))
    return table.read()


def _train(spark: SparkSession, args: Arguments) -> DataFrame:
    """Train and store a classifier on a Parquet table of human verdicts."""
    return training.train_on_verdicts(
        spark.read.parquet(args.labeled_messages), args.model_dir
    )


def _distill(spark: SparkSession, args: Arguments) -> DataFrame:
    """Train and store a cheap classifier that imitates the given model on a log folder."""
    return training.distill(
        _messages(spark, args), _load_classifier(spark, args), args.model_dir
    )


def _load_classifier(spark: SparkSession, args: Arguments) -> Classifier:
    if args.word_weights:
        return word_weight_classifier(spark.read.parquet(args.word_weights))
    if args.trained:
        return training.load_classifier(spark, args.trained)
    if args.transformer:
        return transformer_classifier(spark, args.transformer)
    raise SystemExit(
        "This command needs a model: give --word-weights, --trained or --transformer."
    )


def _scorer(spark: SparkSession, args: Arguments) -> Scorer:
    return (
        baseline_scorer() if args.baseline else as_scorer(_load_classifier(spark, args))
    )


def _vocabulary(spark: SparkSession, args: Arguments) -> Vocabulary:
    if not args.emote_lists:
        raise SystemExit("This table needs --emote-lists.")
    return Vocabulary(
        parse_emote_lists(read_emote_lists(spark, args.emote_lists, args.multi_line))
    )


def _messages(spark: SparkSession, args: Arguments) -> DataFrame:
    return extract_messages(
        LogFolder(spark, args.log_dir, escaped_names=args.escaped_names).lines()
    )


def _get_study_files(args: Arguments) -> study.StudyFiles:
    return study.StudyFiles(
        args.log_dir,
        args.metadata_csv,
        args.emote_lists_csv,
        args.escaped_names,
        args.multi_line,
    )


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        "chatmood", description="Sentiment analytics for live-stream chat logs."
    )
    commands = parser.add_subparsers(required=True, metavar="COMMAND")

    def add_command(
        name: str, command: Command, *paths: str, model: bool = False, **choices
    ) -> argparse.ArgumentParser:
        sub = commands.add_parser(
            name, help=command.__doc__, description=command.__doc__
        )
        sub.set_defaults(command=command)
        for argument, options in choices.items():
            sub.add_argument(
                argument, choices=options, metavar=argument, help="one of: %(choices)s"
            )
        for path in paths:
            sub.add_argument(path)
        sub.add_argument(
            "--master", help="Spark master; by default that of spark-submit"
        )
        sub.add_argument(
            "--conf",
            action="append",
            default=[],
            metavar="KEY=VALUE",
            help="a Spark setting",
        )
        sub.add_argument(
            "--output",
            help="store the result in this new Parquet folder instead of showing it",
        )
        sub.add_argument(
            "--rows", type=int, default=120, help="rows of the result to show"
        )
        sub.add_argument(
            "--escaped-names",
            action="store_true",
            help="log file names are percent-escaped",
        )
        sub.add_argument(
            "--single-line-csv",
            dest="multi_line",
            action="store_false",
            help="no field of the audience and emote files has a line break, so read them in parallel",
        )
        if model:
            model_group = sub.add_mutually_exclusive_group()
            model_group.add_argument(
                "--word-weights",
                metavar="TABLE",
                help="Parquet table of word and weight",
            )
            model_group.add_argument(
                "--trained", metavar="DIR", help="model stored by train or distill"
            )
            model_group.add_argument(
                "--transformer", metavar="DIR", help="transformer exported to ONNX"
            )
            model_group.add_argument(
                "--baseline",
                action="store_true",
                help="meaningless scores, as a control",
            )
        return sub

    study_inputs = ("log_dir", "metadata_csv", "emote_lists_csv")
    sub = add_command("query", _run_query, model=True, query=named_queries())
    sub.add_argument(
        "data_dir",
        nargs="?",
        help="folder of Parquet tables, for whatever the options do not give",
    )
    source_group = sub.add_mutually_exclusive_group()
    source_group.add_argument("--logs", metavar="DIR", help="log folder")
    source_group.add_argument(
        "--messages",
        metavar="TABLE",
        help="table written by ingest; it is not scored again",
    )
    sub.add_argument("--metadata", metavar="CSV", help="audience file")
    sub.add_argument("--emote-lists", metavar="CSV", help="emote file")
    sub.add_argument(
        "--keep",
        metavar="DIR",
        help="keep the result, and any exports or model, below this folder",
    )
    add_command("merge", _merge_logs, "log_dir", "merged_dir")
    add_command("ingest", _ingest, "log_dir", "table_dir", model=True)
    sub = add_command("load-new", _load_new, "log_dir", "archive_dir", model=True)
    sub.add_argument(
        "--run", type=int, required=True, help="number to record with the loaded files"
    )
    sub = add_command("merge-users", _merge_users, "log_dir", "store_dir", model=True)
    sub.add_argument(
        "--delivery",
        type=int,
        required=True,
        help="number of the delivery; each is merged once",
    )
    sub = add_command("study", _run_study, *study_inputs, model=True)
    sub.add_argument("--max-files", type=int, help="read only this many log files")
    sub.add_argument(
        "--first-word",
        action="store_true",
        help="keep only the first word of each message",
    )
    sub.add_argument(
        "--export",
        metavar="DIR",
        help="also write the study's tables below this folder",
    )
    sub = add_command("trial", _dry_run_study, *study_inputs)
    sub.add_argument(
        "--max-files",
        type=int,
        default=study.TRIAL_FILES,
        help="read only this many log files",
    )
    sub = add_command("publish", _publish_report, "csv_dir", report=REPORTS)
    sub.add_argument(
        "--json",
        nargs="+",
        required=True,
        help="JSON Lines files or folders to combine",
    )
    sub = add_command("import", _import_results, kind=imports.COLUMN_MAPPINGS)
    sub.add_argument(
        "--json", nargs="+", default=[], help="JSON Lines files or folders"
    )
    sub.add_argument(
        "--csv", nargs="+", default=[], help="CSV files or folders with a header"
    )
    add_command("charts", _compute_chart_data, "results_dir")
    sub = add_command(
        "follow", _stream_logs, "log_dir", "table_dir", model=True, table=LIVE_TABLES
    )
    sub.add_argument(
        "--emote-lists", metavar="CSV", help="emote file, for the table emotes"
    )
    sub.add_argument("--files-per-batch", type=int, default=ingest.FILES_PER_BATCH)
    sub.add_argument(
        "--once", action="store_true", help="stop after the files that are there now"
    )
    add_command("train", _train, "labeled_messages", "model_dir")
    add_command("distill", _distill, "log_dir", "model_dir", model=True)
    return parser
