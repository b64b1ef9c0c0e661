"""Command-line interface exposing each function in ``tonegauge.commands`` as a subcommand."""

import argparse
import inspect
import logging
import sys
import typing
from collections.abc import Callable, Sequence

from tonegauge.commands import COMMANDS
from tonegauge.errors import TonegaugeError
from tonegauge.session import build_session

OPTION_HELP = {
    "bronze": "Parquet table of rated comments (default: the bronze layer of --lake)",
    "catalog": "catalog that stores silver and gold (default: Parquet below --lake)",
    "csv": "CSV file or folder; dated deliveries lie in load_date=YYYY-MM-DD subfolders",
    "data": "folder with the service's tables as <name>.parquet",
    "events": "Parquet table of typed comment events",
    "every": "keep running at this interval, such as '10 seconds' (default: catch up and stop)",
    "follow": "switch to a new production version while running",
    "gate": "stop before gold if silver fails validation",
    "keep_extra": "also keep, as text, the columns beyond the usual ten",
    "label_offset": "added to the class in each reply; 1 gives the labels 1 and 2",
    "lake": "root folder of the layers",
    "log": "event log: a folder, or kafka://servers/topic",
    "name": "which query or release",
    "output": "new folder for the result",
    "registry": "folder of the model registry",
    "replies": "folder of the table of replies, which a rerun continues",
    "requests": "Parquet table of prediction requests",
    "root": "folder for the job's tables and checkpoint; the same folder resumes the job",
    "runs": "folder of the run log",
    "stage": "registry stage",
    "start": "where in the log a new job begins",
    "statement": "SQL over silver.comments and gold.comment_features",
    "strict": "fail on a record that is no usable event instead of only quarantining it",
    "thresholds": "toxicity values from which a comment counts as toxic, one run each",
    "version": "model version",
}


def build_parser() -> argparse.ArgumentParser:
    """Build the argument parser, deriving options from each command's keyword-only parameters."""
    parser = argparse.ArgumentParser(
        "tonegauge", description="Comment-toxicity jobs on Spark."
    )
    parser.add_argument(
        "--conf",
        action="append",
        default=[],
        type=lambda setting: setting.partition("=")[::2],
        metavar="KEY=VALUE",
        help="a Spark setting; it also overrides the library's defaults",
    )
    subcommands = parser.add_subparsers(required=True, metavar="COMMAND")
    for command in COMMANDS:
        summary = inspect.getdoc(command)
        name = command.__name__.replace("_", "-")
        _add_options(
            subcommands.add_parser(name, help=summary, description=summary), command
        )
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return the exit status."""
    options = vars(build_parser().parse_args(argv))
    command = options.pop("command")
    spark_conf = dict(options.pop("conf"))
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("tonegauge").setLevel(logging.INFO)
    try:
        command(build_session(spark_conf), **options)
    except TonegaugeError as error:
        print(f"tonegauge: {error}", file=sys.stderr)
        return 1
    return 0


def _add_options(parser: argparse.ArgumentParser, command: Callable) -> None:
    parser.set_defaults(command=command)
    for name, parameter in inspect.signature(command).parameters.items():
        if parameter.kind is not parameter.KEYWORD_ONLY:
            continue
        annotation = parameter.annotation
        type_args = typing.get_args(parameter.annotation)
        if annotation is bool:
            option_kwargs = {"action": "store_true"}
        elif typing.get_origin(annotation) is typing.Literal:
            option_kwargs = {"choices": type_args}
        elif typing.get_origin(annotation) is Sequence:
            option_kwargs = {"nargs": "+", "type": type_args[0]}
        else:
            option_kwargs = {"type": int if annotation is int else str}
        required = parameter.default is parameter.empty
        parser.add_argument(
            f"--{name.replace('_', '-')}",
            required=required,
            default=None if required else parameter.default,
            help=OPTION_HELP[name],
            **option_kwargs,
        )
