"""Predict piston failure from pump sensor logs. Stages share data through the output folder."""

import argparse
import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from sensorlens.plans import (
    deciding,
    end_to_end,
    exchange,
    feature_tables,
    scoring,
    stacking,
    training,
)
from sensorlens.recipe import ENSEMBLE, RUNS
from sensorlens.schema import LABELS, READINGS, SPLITS, TEST
from sensorlens.session import build_session
from sensorlens.sources.csv_tables import read_csv_by_header
from sensorlens.sources.sample_files import Folders
from sensorlens.sources.stacked import accepted
from sensorlens.sources.storage import read_table
from sensorlens.streaming import files


def _get_input_folders(args: argparse.Namespace) -> Folders:
    return {split: getattr(args, split) for split in SPLITS if getattr(args, split)}


def _get_csv_paths(args: argparse.Namespace) -> exchange.CsvTables:
    return {split: path for split in SPLITS if (path := getattr(args, f"{split}_csv"))}


def _read_labels(spark: SparkSession, path: str | None) -> DataFrame | None:
    return None if path is None else read_csv_by_header(spark, path, LABELS)


def _run_ingest(spark: SparkSession, args: argparse.Namespace) -> None:
    """Ingest folders of logger files into readings tables, quarantining invalid lines."""
    stacking.stack_delivery(
        spark, _get_input_folders(args), args.output, _read_labels(spark, args.labels)
    )


def _run_features(spark: SparkSession, args: argparse.Namespace) -> None:
    """Build the feature tables from ingested readings or from CSV tables of readings."""
    if csv_paths := _get_csv_paths(args):
        exchange.features_from_csv(
            spark, csv_paths, args.labels_csv, args.output, args.debug
        )
    else:
        readings = accepted(stacking.stacked_delivery(spark, args.output))
        labels = stacking.stored_labels(spark, args.output)
        feature_tables.make_feature_tables(readings, labels, args.output, args.debug)


def _run_train(spark: SparkSession, args: argparse.Namespace) -> None:
    """Cross-validate the runs on stored or CSV feature tables and save the scores."""
    runs = [run for run in RUNS if run.family in (args.family or ENSEMBLE.names)]
    train_args = runs, args.output, not args.refit, args.keep_models
    if csv_paths := _get_csv_paths(args):
        exchange.train_from_csv(spark, csv_paths, *train_args)
    else:
        training.train_runs(
            feature_tables.read_feature_tables(spark, args.output), *train_args
        )


def _run_export(spark: SparkSession, args: argparse.Namespace) -> None:
    """Export the ingested readings and labels, or the feature tables, as CSV under OUTPUT/csv."""
    if args.tables == "features":
        samples = feature_tables.read_feature_tables(spark, args.output)
        exchange.export_features(samples, args.output)
    else:
        readings = accepted(stacking.stacked_delivery(spark, args.output))
        exchange.export_readings(readings, args.output)
        exchange.export_labels(stacking.stored_labels(spark, args.output), args.output)


def _run_predict(spark: SparkSession, args: argparse.Namespace) -> None:
    """Blend the saved test scores and export 0/1 predictions."""
    scores = training.get_score_store(spark, args.output).load(ENSEMBLE.runs, TEST)
    deciding.decide(scores, args.output, ENSEMBLE, _read_labels(spark, args.earlier))


def _run_all(spark: SparkSession, args: argparse.Namespace) -> None:
    """Ingest, build features, train and predict, rerunning only incomplete or stale stages."""
    history = (
        None if args.history is None else read_table(spark, args.history, READINGS)
    )
    labels = _read_labels(spark, args.labels)
    end_to_end.run_all(
        spark, _get_input_folders(args), labels, args.output, history, RUNS, ENSEMBLE
    )


def _run_merge(spark: SparkSession, args: argparse.Namespace) -> None:
    """Ingest a delivery and upsert its features into a stored feature table."""
    readings = stacking.stack_delivery(spark, _get_input_folders(args), args.output)
    store = feature_tables.feature_store(spark, args.store)
    merged = feature_tables.merge_delivery(store, readings)
    merged.groupBy("action").count().show()


def _run_score(spark: SparkSession, args: argparse.Namespace) -> None:
    """Ingest a delivery and score it with saved fold models."""
    scoring.score_files(spark, _get_input_folders(args), args.models, args.output)


def _run_watch(spark: SparkSession, args: argparse.Namespace) -> None:
    """Ingest logger files as they arrive, and score them if models are given."""
    folders = _get_input_folders(args)
    output = args.output
    if args.score_with is None:
        query = files.start_stacking(spark, folders, output, every=args.every)
    else:
        query = files.start_scoring(
            spark, folders, args.score_with, output, every=args.every
        )
    query.awaitTermination()


_OPTIONS = {
    "--output": {"required": True, "help": "folder for tables, reports and progress"},
    "--train": {"help": "folder of train logger files"},
    "--test": {"help": "folder of test logger files"},
    "--labels": {
        "required": True,
        "help": "CSV with the header sample_file_name,label",
    },
    "--train-csv": {"help": "start from this CSV table of the train split"},
    "--test-csv": {"help": "start from this CSV table of the test split"},
    "--labels-csv": {"help": "the label list that goes with CSV tables of readings"},
    "tables": {"choices": ["readings", "features"]},
    "--history": {"help": "Parquet table of readings from earlier deliveries"},
    "--debug": {
        "action": "store_true",
        "help": "use only the first readings of each split",
    },
    "--family": {"action": "append", "choices": ENSEMBLE.names, "help": "default: all"},
    "--refit": {
        "action": "store_true",
        "help": "also fit the runs that are already saved",
    },
    "--keep-models": {
        "action": "store_true",
        "help": "save fold models below OUTPUT/models",
    },
    "--earlier": {"help": "an earlier decision CSV to compare with"},
    "--store": {"required": True, "help": "folder of the stored feature table"},
    "--models": {"required": True, "help": "folder of one run's saved fold models"},
    "--score-with": {"help": "folder of one run's saved fold models"},
    "--every": {"help": "keep running at this interval, such as '1 minute'"},
}
_COMMANDS = {
    "stack": (_run_ingest, ["--train", "--test", "--labels"]),
    "features": (
        _run_features,
        ["--debug", "--train-csv", "--test-csv", "--labels-csv"],
    ),
    "train": (
        _run_train,
        ["--family", "--refit", "--keep-models", "--train-csv", "--test-csv"],
    ),
    "export": (_run_export, ["tables"]),
    "decide": (_run_predict, ["--earlier"]),
    "all": (_run_all, ["--train", "--test", "--labels", "--history"]),
    "merge": (_run_merge, ["--train", "--test", "--store"]),
    "score": (_run_score, ["--train", "--test", "--models"]),
    "watch": (_run_watch, ["--train", "--test", "--score-with", "--every"]),
}


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the arguments and run the selected command."""
    parser = argparse.ArgumentParser(prog="sensorlens", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="command")
    for name, (handler, options) in _COMMANDS.items():
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(job=handler)
        for option in (*options, "--output"):
            subparser.add_argument(option, **_OPTIONS[option])
    args = parser.parse_args(argv)
    if "train" in args and not _get_input_folders(args):
        parser.error("give --train, --test or both")
    if "labels_csv" in args and bool(args.labels_csv) != bool(_get_csv_paths(args)):
        parser.error("--labels-csv and CSV tables of readings go together")

    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("sensorlens").setLevel(logging.INFO)
    args.job(build_session(), args)
