"""Build a CLI from a job's ``run`` function, exposing its parameters as options."""

import argparse
import inspect
from collections.abc import Callable, Sequence
from typing import Literal, get_args, get_origin

from pyspark.sql import DataFrame

from airloom.session import build_session

FileFormat = Literal["csv", "parquet"]
Job = Callable[..., DataFrame]


def _build_argument_options(parameter: inspect.Parameter) -> dict:
    annotation = parameter.annotation
    if annotation is bool:
        return {"action": "store_true"}
    if get_origin(annotation) is Literal:
        options = {"choices": get_args(annotation)}
    else:
        options = {"type": next(iter(get_args(annotation)), annotation)}
    if parameter.default is parameter.empty:
        return options | {"required": True}
    return options | {"default": parameter.default, "help": "default: %(default)s"}


def _parse_setting(text: str) -> tuple[str, str]:
    key, separator, value = text.partition("=")
    if not separator:
        raise argparse.ArgumentTypeError(f"{text!r} is not of the form KEY=VALUE")
    return key, value


def build_parser(job: Job, program: str | None = None) -> argparse.ArgumentParser:
    """Build a job's parser, skipping the session and keyword-only (object-valued) parameters."""
    parser = argparse.ArgumentParser(
        program,
        description=inspect.getdoc(job),
        formatter_class=argparse.RawDescriptionHelpFormatter,
    )
    for parameter in list(inspect.signature(job).parameters.values())[1:]:
        if parameter.kind is not parameter.KEYWORD_ONLY:
            parser.add_argument(
                f"--{parameter.name.replace('_', '-')}",
                **_build_argument_options(parameter),
            )
    parser.add_argument(
        "--show", type=int, default=0, metavar="N", help="print N result rows"
    )
    parser.add_argument(
        "--conf",
        type=_parse_setting,
        action="append",
        default=[],
        metavar="KEY=VALUE",
        help="a Spark setting; may be repeated",
    )
    return parser


def main(
    job: Job, arguments: Sequence[str] | None = None, program: str | None = None
) -> None:
    parser = build_parser(job, program)
    options = vars(parser.parse_args(arguments))
    rows_to_show = options.pop("show")
    spark_conf = dict(options.pop("conf"))
    result_df = job(build_session(parser.prog, spark_conf), **options)
    if rows_to_show:
        result_df.show(rows_to_show, truncate=False)
