"""The command line: ``python -m outskirts <command>``."""

from __future__ import annotations

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from outskirts.operators import run_history
from outskirts.operators.recipes import (
    DEFAULT_K,
    KMEANS_ONE_HOT_SCALED,
    RECIPES,
    SWEEP_KS,
    train,
)
from outskirts.operators.sampling import SAMPLE_SEED
from outskirts.plans import (
    clusters,
    detection,
    evaluation,
    features,
    history,
    live,
    loading,
    training,
    tuning,
)
from outskirts.session import get_session
from outskirts.sources.captures import ConnectionStore, read_connections, read_lines
from outskirts.sources.exports import export_anomalies, quarantine_records
from outskirts.sources.files import Location
from outskirts.sources.model_files import load_detector, save_detector
from outskirts.sources.reports import read_report_files, current_utc_minute
from outskirts.sweep import run_sweep

RECIPES_BY_NAME = {recipe.name: recipe for recipe in RECIPES}
MAX_DISPLAY_ROWS = 50


def get_builtin_jobs() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return the jobs of :mod:`outskirts.plans` by name."""
    return {
        name: function
        for module in (
            loading,
            features,
            training,
            tuning,
            clusters,
            detection,
            evaluation,
            history,
            live,
        )
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if not name.startswith("_")
        and list(inspect.signature(function).parameters)[:2] == ["spark", "data_dir"]
    }


def main(arguments: Sequence[str] | None = None) -> None:
    """Run one command."""
    options = _build_parser().parse_args(arguments)
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("outskirts").setLevel(logging.INFO)
    options.command(options)


def _sweep(options: argparse.Namespace) -> None:
    """Fit the recipes for many k on capture files; write run reports and anomalies."""
    recipes = [RECIPES_BY_NAME[name] for name in options.recipes]
    paths = options.train, options.test, options.output
    run_sweep(
        get_session(),
        *paths,
        options.fraction,
        options.seed,
        recipes,
        options.k,
        share_passes=options.shared,
    )


def _train(options: argparse.Namespace) -> None:
    """Fit one detector on capture files and save it."""
    spark = get_session()
    file = Location(spark, options.detector)
    file.require_absent()
    fitted = train(
        read_connections(spark, options.captures),
        RECIPES_BY_NAME[options.recipe],
        [options.k],
    )
    save_detector(fitted.detector(), file)


def _detect(options: argparse.Namespace) -> None:
    """Write the anomalies that a saved detector finds in capture files."""
    spark = get_session()
    detector = load_detector(Location(spark, options.detector))
    output = Location(spark, options.output)
    records = read_connections(spark, options.captures)
    export_anomalies(detector, records, output, current_utc_minute())
    quarantine_records(
        records.filter(~detector.clustering.space.is_usable(records)),
        output / "skipped",
    )


def _ingest(options: argparse.Namespace) -> None:
    """Load new capture files into a typed table, with a quarantine for bad lines."""
    spark = get_session()
    store = ConnectionStore(Location(spark, options.store))
    store.load_new_files(read_lines(spark, options.captures))
    store.tallies().orderBy("file_name").show(MAX_DISPLAY_ROWS, truncate=False)


def _scores(options: argparse.Namespace) -> None:
    """Show score against k from a folder, or a glob of folders, of run reports."""
    runs = run_history.get_latest_runs(
        read_report_files(get_session(), options.folders)
    )
    run_history.pivot_scores(runs).orderBy("series", "k").show(
        MAX_DISPLAY_ROWS, truncate=False
    )


def _jobs(options: argparse.Namespace) -> None:
    """List the ready-made jobs."""
    for name, job in get_builtin_jobs().items():
        print(f"{name:28}{job.__doc__.splitlines()[0]}")


def _run(options: argparse.Namespace) -> None:
    """Run a ready-made job on a folder of Parquet tables."""
    job = get_builtin_jobs()[options.job]
    if options.output and "output" not in inspect.signature(job).parameters:
        raise SystemExit(
            f"{options.job} writes no files of its own; use --result to keep its rows"
        )
    result = job(
        get_session(),
        options.tables,
        **({"output": options.output} if options.output else {}),
    )
    if options.result:
        result.write.parquet(options.result)
    else:
        result.show(MAX_DISPLAY_ROWS)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="outskirts", description="Cluster connection records and find anomalies."
    )
    commands = parser.add_subparsers(required=True, metavar="command")

    def add(
        command: Callable[[argparse.Namespace], None], *paths: str
    ) -> argparse.ArgumentParser:
        own = commands.add_parser(
            command.__name__.lstrip("_"),
            help=command.__doc__,
            description=command.__doc__,
        )
        own.set_defaults(command=command)
        for name in paths:
            own.add_argument(name)
        return own

    sweep = add(_sweep, "train", "test", "output")
    sweep.add_argument(
        "--fraction",
        type=float,
        default=1.0,
        help="share of the training records to use",
    )
    sweep.add_argument(
        "--seed", type=int, default=SAMPLE_SEED, help="seed of that sample"
    )
    sweep.add_argument(
        "--recipes", nargs="+", choices=RECIPES_BY_NAME, default=list(RECIPES_BY_NAME)
    )
    sweep.add_argument("--k", nargs="+", type=int, default=SWEEP_KS)
    sweep.add_argument(
        "--one-by-one",
        dest="shared",
        action="store_false",
        help="fit and time each k on its own",
    )

    fit = add(_train, "captures", "detector")
    fit.add_argument(
        "--recipe", choices=RECIPES_BY_NAME, default=KMEANS_ONE_HOT_SCALED.name
    )
    fit.add_argument("--k", type=int, default=DEFAULT_K)

    add(_detect, "detector", "captures", "output")
    add(_ingest, "captures", "store")
    add(_scores, "folders")
    add(_jobs)

    run = add(_run)
    run.add_argument("job", choices=get_builtin_jobs(), metavar="job")
    run.add_argument("tables")
    run.add_argument("--output", help="folder for the files that the job writes")
    run.add_argument(
        "--result",
        help="new Parquet folder for the job's rows; without it, the first are shown",
    )
    return parser
