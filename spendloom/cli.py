"""Command-line interface for running jobs. A job's keyword arguments become its CLI options."""

import argparse
import dataclasses
import inspect
import json
import logging
import pkgutil
import typing
from collections.abc import Callable, Mapping, Sequence
from importlib import import_module

from pyspark.sql import DataFrame

from spendloom import plans, streaming
from spendloom.session import build_session

Job = Callable[..., DataFrame]


def jobs() -> dict[str, Job]:
    """Return all batch and streaming jobs, keyed by name."""
    modules = [
        import_module(f"{package.__name__}.{module_info.name}")
        for package in (plans, streaming)
        for module_info in pkgutil.iter_modules(package.__path__)
    ]
    return {
        name: getattr(m, name) for m in modules for name in getattr(m, "__all__", ())
    }


def _make_settings_parser(defaults) -> Callable[[str], object]:
    def settings(overrides_json: str):
        return dataclasses.replace(defaults, **json.loads(overrides_json))

    return settings


def _get_argument_options(parameter: inspect.Parameter) -> dict | None:
    """Return the `add_argument` options for a parameter, or None if its type is unsupported."""
    default = parameter.default
    if isinstance(default, bool):
        return {"action": "store_true"}
    if isinstance(default, tuple):
        return {"nargs": "+"}
    if dataclasses.is_dataclass(default):
        return {"type": _make_settings_parser(default), "metavar": "JSON"}
    arg_type = (*typing.get_args(parameter.annotation), parameter.annotation)[0]
    return {"type": arg_type} if arg_type in (str, int, float) else None


def build_parser(offered: Mapping[str, Job] | None = None) -> argparse.ArgumentParser:
    """Build a parser with one subcommand per job in `offered`, which defaults to `jobs()`."""
    parser = argparse.ArgumentParser(
        "spendloom", description="Run a job and show its result."
    )
    subparsers = parser.add_subparsers(required=True, metavar="JOB")
    for name, job in sorted((offered or jobs()).items()):
        description = inspect.getdoc(job)
        summary = description.splitlines()[0]
        subparser = subparsers.add_parser(name, help=summary, description=description)
        subparser.set_defaults(job=job)
        subparser.add_argument("data_dir", help="the folder that holds the inputs")
        subparser.add_argument(
            "--show", type=int, default=20, help="result rows to print"
        )
        for parameter in inspect.signature(job).parameters.values():
            flag = f"--{parameter.name.replace('_', '-')}"
            if parameter.name == "out_dir":
                subparser.add_argument(
                    flag, required=True, help="the workspace to publish to"
                )
            elif parameter.kind is parameter.KEYWORD_ONLY and (
                options := _get_argument_options(parameter)
            ):
                default = parameter.default
                subparser.add_argument(
                    flag, default=default, help=f"default: {default}", **options
                )
        subparser.add_argument(
            "--save", help="a new folder for the whole result, as Parquet"
        )
    return parser


def main(
    argv: Sequence[str] | None = None, offered: Mapping[str, Job] | None = None
) -> None:
    """Parse the command-line arguments and run the selected job."""
    options = vars(build_parser(offered).parse_args(argv))
    job = options.pop("job")
    num_rows = options.pop("show")
    save_path = options.pop("save")
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("spendloom").setLevel(logging.INFO)
    spark = build_session()
    try:
        result_df = job(spark, **options)
    except (FileNotFoundError, ValueError) as exc:
        raise SystemExit(f"{job.__name__}: {exc}") from exc
    if save_path:
        result_df.write.parquet(save_path)
        result_df = spark.read.parquet(save_path)
    result_df.show(num_rows, truncate=40)
