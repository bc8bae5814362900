"""Command-line interface: ``python -m stayrank <job> ...``, with one subcommand per job."""

import argparse
import logging
from collections.abc import Callable, Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from stayrank.operators.splits import Split
from stayrank.plans import analysis_runs, ranking_runs
from stayrank.plans.models import RankingModel
from stayrank.ranker.settings import BROAD, TUNED, RankerSettings
from stayrank.schema import FEED_SCHEMA, UNLABELLED_LOG_SCHEMA
from stayrank.session import build_session
from stayrank.sources.logs import read_log
from stayrank.sources.sinks import write_report, write_summary
from stayrank.sources.storage import clear_scratch, get_published_path, publishing
from stayrank.streaming import corrections
from stayrank.streaming.csv_landing import ExportLoader
from stayrank.streaming.enrichment import enrich_feed
from stayrank.streaming.live_ranking import rank_stream, rerank_stream
from stayrank.streaming.streams import read_stream

_CLI_ARGUMENTS = {
    "labelled": {"help": "log with outcomes: Parquet or headed CSV"},
    "unlabelled": {"help": "log to rank: Parquet or headed CSV"},
    "model": {
        "help": "the 'model' folder of a training run, or a table of trees over raw columns"
    },
    "feed": {"help": "folder that Parquet files of feed messages arrive in"},
    "arrivals": {
        "help": "folder that Parquet files of unlabelled impressions arrive in"
    },
    "landing": {"help": "folder that CSV exports arrive in"},
    "--rounds": {"type": int, "help": "boosting round limit, instead of the preset's"},
    "--progress": {"help": "folder to save finished trees in, and to resume from"},
    "--split": {
        "type": Split.parse,
        "default": Split(),
        "help": "method:share:seed, by default stable:0.2:42",
    },
    "--splits": {
        "type": Split.parse,
        "action": "append",
        "help": "a method:share:seed to compare; may be repeated",
    },
    "--with-position": {
        "action": "store_true",
        "help": "also train on the display position, which leaks",
    },
    "--split-first": {
        "action": "store_true",
        "help": "keep validation outcomes out of the hotel rates",
    },
    "--single-file": {
        "action": "store_true",
        "help": "write one CSV file; for small rankings",
    },
    "--column": {"default": "price_usd", "help": "column to look for outliers in"},
    "--every": {
        "help": "keep polling at this interval, e.g. '1 minute', instead of catching up once"
    },
}


def _run_training(
    train_fn: Callable,
    preset: RankerSettings,
    spark: SparkSession,
    args: argparse.Namespace,
) -> str:
    settings = preset.limited_to(args.rounds)
    return train_fn(
        spark, args.labelled, args.unlabelled, args.output, settings, args.progress
    ).folder


def _read_feed(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    return read_stream(spark, args.feed, FEED_SCHEMA)


def validate(spark: SparkSession, args: argparse.Namespace) -> str:
    """Train with early stopping, and rank the held-out and the unlabelled searches."""
    return _run_training(
        partial(ranking_runs.run_validation, split=args.split), TUNED, spark, args
    )


def submit(spark: SparkSession, args: argparse.Namespace) -> str:
    """Train on all labelled rows, with embeddings, and rank the unlabelled searches."""
    return _run_training(ranking_runs.run_submission, TUNED, spark, args)


def auto(spark: SparkSession, args: argparse.Namespace) -> str:
    """Train on every numeric column that the logs share, and rank the unlabelled searches."""
    options = {
        "with_position": args.with_position,
        "split_first": args.split_first,
        "split": args.split,
    }
    return _run_training(
        partial(ranking_runs.run_automatic, **options), BROAD, spark, args
    )


def _run_comparison(
    compare_fn: Callable, spark: SparkSession, args: argparse.Namespace
) -> str:
    trials = compare_fn(read_log(spark, args.labelled), TUNED.limited_to(args.rounds))
    with publishing(spark, args.output) as output_dir:
        write_summary(trials, output_dir, ["ndcg_rank"])
    return get_published_path(args.output)


def tune(spark: SparkSession, args: argparse.Namespace) -> str:
    """Run a random hyperparameter search with the tuned settings as the baseline."""
    return _run_comparison(ranking_runs.run_tuning, spark, args)


def select_features(spark: SparkSession, args: argparse.Namespace) -> str:
    """Retrain with and without each optional feature group."""
    return _run_comparison(ranking_runs.run_feature_selection, spark, args)


def compare_splits(spark: SparkSession, args: argparse.Namespace) -> str:
    """Rebuild the features and retrain on several splits to measure the variation in validation NDCG."""
    splits = args.splits or ranking_runs.COMPARED_SPLITS
    settings = TUNED.limited_to(args.rounds)
    return ranking_runs.run_split_comparison(
        spark, args.labelled, args.output, splits, settings
    ).folder


def rank(spark: SparkSession, args: argparse.Namespace) -> str:
    """Build the features of a raw log and rank it with a stored model."""
    return ranking_runs.run_scoring(
        spark, args.model, args.unlabelled, args.output, args.single_file
    ).folder


def sample(spark: SparkSession, args: argparse.Namespace) -> str:
    """Write the first rows of both logs as a sample for testing the other jobs."""
    analysis_runs.write_sample(
        read_log(spark, args.labelled), read_log(spark, args.unlabelled), args.output
    )
    return get_published_path(args.output)


def explore(spark: SparkSession, args: argparse.Namespace) -> str:
    """Report missing values and outliers."""
    with publishing(spark, args.output) as output_dir:
        write_report(
            [analysis_runs.run_exploration(spark, args.labelled, args.column)],
            output_dir,
        )
    return get_published_path(args.output)


def catalog(spark: SparkSession, args: argparse.Namespace) -> str:
    """Write one row per hotel, with its personas."""
    with publishing(spark, args.output) as output_dir:
        analysis_runs.run_catalog(spark, args.labelled).write.parquet(output_dir)
    return get_published_path(args.output)


def encode(spark: SparkSession, args: argparse.Namespace) -> str:
    """Add hotel performance features to both logs and audit them."""
    return analysis_runs.run_encoding(
        spark, args.labelled, args.unlabelled, args.output
    ).folder


def load_exports(spark: SparkSession, args: argparse.Namespace) -> None:
    """Ingest each incoming CSV export exactly once, quarantining malformed lines."""
    ExportLoader(spark, args.output).follow_folder(args.landing, every=args.every)


def follow_log(spark: SparkSession, args: argparse.Namespace) -> None:
    """Upsert feed messages into the labelled log."""
    corrections.upsert_log(
        read_log(spark, args.labelled), _read_feed(spark, args), args.output, args.every
    )


def follow_hotels(spark: SparkSession, args: argparse.Namespace) -> None:
    """Incrementally update the hotel profiles of a labelled log from the feed."""
    summary = corrections.open_hotel_profiles(spark, args.output)
    log_df = read_log(spark, args.labelled)
    corrections.update_summary_from_feed(
        summary, _read_feed(spark, args), args.output, log_df, args.every
    )


def follow_destinations(spark: SparkSession, args: argparse.Namespace) -> None:
    """Incrementally update destination rates from the feed."""
    summary = corrections.open_destination_profiles(spark, args.output)
    corrections.update_summary_from_feed(
        summary, _read_feed(spark, args), args.output, every=args.every
    )


def follow_days(spark: SparkSession, args: argparse.Namespace) -> None:
    """Incrementally update daily outcomes from the feed."""
    summary = corrections.open_daily_outcomes(spark, args.output)
    corrections.update_summary_from_feed(
        summary, _read_feed(spark, args), args.output, every=args.every
    )


def follow_ranking(spark: SparkSession, args: argparse.Namespace) -> None:
    """Maintain the full ranking of each incoming search, or its top five hotels for a trees-only model."""
    stream_df = read_stream(spark, args.arrivals, UNLABELLED_LOG_SCHEMA)
    model = RankingModel.load(spark, args.model)
    if model.features:
        rerank_stream(stream_df, model, args.output, args.every)
    else:
        rank_stream(stream_df, model.trees, args.output, every=args.every)


def rerank(spark: SparkSession, args: argparse.Namespace) -> None:
    """Rerank the feed's searches with a trained model as impressions and corrections arrive."""
    rerank_stream(
        _read_feed(spark, args),
        RankingModel.load(spark, args.model),
        args.output,
        args.every,
    )


def enrich(spark: SparkSession, args: argparse.Namespace) -> None:
    """Add hotel history and the price cap to each message of the feed."""
    enrich_feed(
        read_log(spark, args.labelled), _read_feed(spark, args), args.output, args.every
    )


_JOB_ARGUMENTS = {
    validate: ("labelled", "unlabelled", "--rounds", "--progress", "--split"),
    submit: ("labelled", "unlabelled", "--rounds", "--progress"),
    auto: (
        "labelled",
        "unlabelled",
        "--rounds",
        "--progress",
        "--split",
        "--with-position",
        "--split-first",
    ),
    tune: ("labelled", "--rounds"),
    select_features: ("labelled", "--rounds"),
    compare_splits: ("labelled", "--rounds", "--splits"),
    rank: ("unlabelled", "model", "--single-file"),
    sample: ("labelled", "unlabelled"),
    explore: ("labelled", "--column"),
    catalog: ("labelled",),
    encode: ("labelled", "unlabelled"),
    load_exports: ("landing", "--every"),
    follow_log: ("labelled", "feed", "--every"),
    follow_hotels: ("labelled", "feed", "--every"),
    follow_destinations: ("feed", "--every"),
    follow_days: ("feed", "--every"),
    follow_ranking: ("arrivals", "model", "--every"),
    rerank: ("feed", "model", "--every"),
    enrich: ("labelled", "feed", "--every"),
}


def parse(argv: Sequence[str] | None = None) -> argparse.Namespace:
    """Parse command-line arguments. The selected job function is stored in ``job``."""
    parser = argparse.ArgumentParser(
        "stayrank", description="Jobs over hotel search logs."
    )
    subparsers = parser.add_subparsers(required=True, metavar="job")
    for job, arg_names in _JOB_ARGUMENTS.items():
        subparser = subparsers.add_parser(
            job.__name__.replace("_", "-"), help=job.__doc__, description=job.__doc__
        )
        subparser.set_defaults(job=job)
        for arg_name in arg_names:
            subparser.add_argument(arg_name, **_CLI_ARGUMENTS[arg_name])
        subparser.add_argument("output", help="folder for the results")
    return parser.parse_args(argv)


def main(argv: Sequence[str] | None = None) -> None:
    """Run the selected job and print its output path."""
    args = parse(argv)
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("stayrank").setLevel(logging.INFO)
    spark = build_session()
    print(args.job(spark, args) or args.output)
    clear_scratch(spark)
