"""Command-line interface: ``python -m ardoise JOB --data FOLDER [--store FOLDER] [options]``."""

import argparse
import inspect
import logging
import typing
from collections.abc import Callable, Sequence
from datetime import date

from ardoise import upkeep
from ardoise.catalog import JOBS
from ardoise.session import build_session
from ardoise.sources.files import HadoopFileSystem

_COMMANDS = JOBS | upkeep.COMMANDS
_ARG_PARSERS: dict[type, Callable] = {
    int: int,
    str: str,
    date: date.fromisoformat,
    list[int]: lambda text: [int(part) for part in text.split(",")],
}


def _add_option(parser: argparse.ArgumentParser, parameter: inspect.Parameter) -> None:
    flag = "--" + parameter.name.replace("_", "-")
    arg_type = next(iter(typing.get_args(parameter.annotation)), parameter.annotation)
    if arg_type is bool:
        parser.add_argument(flag, action="store_true")
    elif parameter.default is parameter.empty:
        parser.add_argument(flag, type=_ARG_PARSERS[arg_type], required=True)
    else:
        parser.add_argument(
            flag,
            type=_ARG_PARSERS[arg_type],
            default=parameter.default,
            metavar="YYYY-MM-DD" if arg_type is date else None,
            help=None if parameter.default is None else "default: %(default)s",
        )


def build_parser() -> argparse.ArgumentParser:
    """Build a parser with one subcommand per job, exposing keyword-only arguments as options."""
    parser = argparse.ArgumentParser(
        "ardoise", description="Customer account ledgers on Spark."
    )
    subparsers = parser.add_subparsers(dest="job", required=True, metavar="JOB")
    for name, job in _COMMANDS.items():
        doc = inspect.getdoc(job)
        command = subparsers.add_parser(name, help=doc.splitlines()[0], description=doc)
        command.add_argument("--data", required=True, help="folder of the input tables")
        command.add_argument("--store", help="folder of the tables that jobs maintain")
        command.add_argument(
            "--out", help="new folder for the result, as Parquet; else print it"
        )
        for parameter in inspect.signature(job).parameters.values():
            if parameter.kind is parameter.KEYWORD_ONLY:
                _add_option(command, parameter)
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    parser = build_parser()
    options = vars(parser.parse_args(argv))
    job, data_dir, store_dir, out = (
        options.pop(name) for name in ("job", "data", "store", "out")
    )
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("ardoise").setLevel(logging.INFO)
    spark = build_session()
    try:
        if not HadoopFileSystem(spark, data_dir).exists(data_dir):
            raise FileNotFoundError(f"there is no data folder {data_dir}")
        if out and HadoopFileSystem(spark, out).exists(out):
            raise FileExistsError(f"the result folder {out} exists already")
        result_df = _COMMANDS[job](spark, data_dir, store_dir, **options)
    except (ValueError, FileNotFoundError, FileExistsError) as error:
        parser.exit(2, f"ardoise {job}: {error}\n")
    if out:
        result_df.write.parquet(out)
    else:
        result_df.show(truncate=40)
