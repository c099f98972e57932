"""Drug-response classification from gene counts. Run a job, an experiment or an import."""

import argparse
import inspect
import tomllib
from collections.abc import Callable, Sequence
from functools import partial
from pathlib import Path
from types import ModuleType

from pyspark.sql import DataFrame, SparkSession

from doselens.learning.config import parse_settings
from doselens.learning.experiment import Experiment
from doselens.plans import (
    all_drugs,
    cohorts,
    evaluation,
    families,
    gene_lists,
    genes,
    heatmaps,
    ingest,
    models,
    reports,
    runs,
    screen,
    studies,
)
from doselens.plans.experiments import run_experiment
from doselens.plans.importing import READERS, import_table
from doselens.session import build_session
from doselens.sources.output import job_output, get_latest_output
from doselens.streaming import responses, results
from doselens.streaming.tables import Pace

_JOB_MODULES = (
    *(
        ingest,
        screen,
        families,
        cohorts,
        genes,
        heatmaps,
        models,
        runs,
        all_drugs,
        studies,
    ),
    *(evaluation, gene_lists, reports, responses, results),
)

Jobs = dict[str, Callable[..., DataFrame]]


def discover_jobs(modules: Sequence[ModuleType] = _JOB_MODULES) -> Jobs:
    """Find the modules' public functions that require only ``spark`` and ``data_dir`` and return a DataFrame."""
    return {
        name: function
        for module in modules
        for name, function in vars(module).items()
        if not name.startswith("_")
        and inspect.isfunction(function)
        and function.__module__ == module.__name__
        and _get_required_params(function) == ["spark", "data_dir"]
        and inspect.signature(function).return_annotation is DataFrame
    }


def main(
    argv: Sequence[str] | None = None, modules: Sequence[ModuleType] = _JOB_MODULES
) -> None:
    """Run the CLI with the jobs discovered in ``modules``."""
    parser = _build_parser(discover_jobs(modules))
    args = parser.parse_args(argv)
    try:
        args.command(args)
    except ValueError as error:
        parser.error(str(error))


def _build_parser(offered: Jobs) -> argparse.ArgumentParser:
    common_parser = argparse.ArgumentParser(add_help=False)
    common_parser.add_argument(
        "--data", required=True, help="the folder of the input tables"
    )
    common_parser.add_argument(
        "--master",
        help="the Spark master, such as local[8]; leave it out under spark-submit",
    )
    common_parser.add_argument(
        "--set",
        action="append",
        default=[],
        type=_setting,
        metavar="NAME=VALUE",
        help="a setting, as in TOML",
    )
    output_parser = argparse.ArgumentParser(add_help=False, parents=[common_parser])
    output_parser.add_argument(
        "--output", required=True, help="the folder under which results are written"
    )

    parser = argparse.ArgumentParser(prog="doselens", description=__doc__)
    subparsers = parser.add_subparsers(required=True)
    subparsers.add_parser("jobs", help="list the jobs").set_defaults(
        command=partial(_list_jobs, offered)
    )

    job_parser = subparsers.add_parser(
        "run", parents=[output_parser], help="run one job"
    )
    job_parser.add_argument("job", choices=offered, metavar="JOB")
    job_parser.set_defaults(command=partial(_run_job, offered))

    experiment_parser = subparsers.add_parser(
        "experiment", parents=[output_parser], help="run the experiment in a TOML file"
    )
    experiment_parser.add_argument("config", type=Path)
    experiment_parser.set_defaults(command=_run_experiment)

    import_parser = subparsers.add_parser(
        "import",
        parents=[common_parser],
        help="read delivered files into an input table",
    )
    import_parser.add_argument("table", choices=READERS)
    import_parser.add_argument("source", help="a file, a folder or a pattern")
    import_parser.set_defaults(command=_import)
    return parser


def _list_jobs(offered: Jobs, _: argparse.Namespace) -> None:
    for name, job in offered.items():
        print(f"{name:31}{inspect.getdoc(job).splitlines()[0]}")


def _run_job(offered: Jobs, given: argparse.Namespace) -> None:
    job = offered[given.job]
    settings = parse_settings(dict(given.set))
    if "pace" in settings:
        settings["pace"] = Pace(**settings["pace"])
    if "output" in inspect.signature(job).parameters:
        settings["output"] = given.output
    _validate_call_args(job, None, given.data, **settings)
    spark = _get_or_create_session(given)
    result_df = job(spark, given.data, **settings)
    with job_output(spark, given.output, f"results/{given.job}") as out:
        out.parquet("rows", result_df)
    print(out.path("rows"))


def _run_experiment(given: argparse.Namespace) -> None:
    settings = parse_settings(
        {**tomllib.loads(given.config.read_text("utf-8")), **dict(given.set)}
    )
    _validate_call_args(Experiment, **settings)
    experiment = Experiment(**settings)
    spark = _get_or_create_session(given)
    run_experiment(spark, given.data, experiment, given.output)
    print(get_latest_output(spark, given.output, experiment.folder))


def _import(given: argparse.Namespace) -> None:
    _validate_call_args(READERS[given.table], None, given.source, **dict(given.set))
    import_table(
        _get_or_create_session(given),
        given.data,
        given.table,
        given.source,
        **dict(given.set),
    )


def _get_or_create_session(given: argparse.Namespace) -> SparkSession:
    return SparkSession.getActiveSession() or build_session(given.master)


def _setting(text: str) -> tuple[str, object]:
    """Parse ``NAME=VALUE``. A value that is not valid TOML is kept as a string, so names need no quotes."""
    name, value = text.split("=", 1)
    try:
        return name, tomllib.loads(f"value = {value}")["value"]
    except tomllib.TOMLDecodeError:
        return name, value


def _validate_call_args(function: Callable, *args, **kwargs) -> None:
    try:
        inspect.signature(function).bind(*args, **kwargs)
    except TypeError as error:
        raise ValueError(f"wrong settings: {error}") from None


def _get_required_params(function: Callable) -> list[str]:
    params = inspect.signature(function).parameters.values()
    return [
        param.name
        for param in params
        if param.default is param.empty and param.kind is not param.VAR_KEYWORD
    ]
