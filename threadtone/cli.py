"""Command-line interface: one subcommand per plan, with the plan's parameters as options."""

from __future__ import annotations

import argparse
import inspect
from datetime import UTC, date, datetime
from typing import get_type_hints

from pyspark.sql import SparkSession

from threadtone.plans.registry import PLANS
from threadtone.runtime import build_session


def main(argv: list[str] | None = None, spark: SparkSession | None = None) -> None:
    """Run the plan selected by ``argv``, creating a session if ``spark`` is not provided."""
    options = vars(_build_parser().parse_args(argv))
    plan_name, output_path, num_rows, conf = map(
        options.pop, ("plan", "output", "rows", "conf")
    )
    result_df = PLANS[plan_name](spark or build_session(dict(conf)), **options)
    if output_path:
        result_df.write.parquet(output_path)
    else:
        result_df.show(num_rows, truncate=60)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        "threadtone", description="Run a job or report on Spark."
    )
    subparsers = parser.add_subparsers(dest="plan", required=True, metavar="PLAN")
    for name, plan in PLANS.items():
        doc = inspect.getdoc(plan)
        subparser = subparsers.add_parser(
            name, help=doc.splitlines()[0], description=doc
        )
        subparser.add_argument("data_dir", help="the folder with the landed inputs")
        subparser.add_argument(
            "--output", help="write the result to this new Parquet folder"
        )
        subparser.add_argument(
            "--rows", type=int, default=20, help="rows to print without --output"
        )
        subparser.add_argument(
            "--conf",
            type=_parse_setting,
            action="append",
            default=[],
            help="a Spark setting: KEY=VALUE",
        )
        type_hints = get_type_hints(plan)
        for param in list(inspect.signature(plan).parameters.values())[2:]:
            flag = "--" + param.name.replace("_", "-")
            subparser.add_argument(
                flag, **_argument_kwargs(type_hints[param.name], param.default)
            )
    return parser


def _argument_kwargs(param_type: object, default: object) -> dict:
    if param_type is bool:
        return {"action": "store_true"}
    if param_type == datetime | None:
        return {"type": _parse_timestamp, "help": "default: now"}
    parse = {int: int, date: date.fromisoformat}.get(param_type, str)
    return {
        "type": parse,
        "default": default,
        "help": default and f"default: {default}",
    }


def _parse_timestamp(text: str) -> datetime:
    parsed = datetime.fromisoformat(text)
    return parsed if parsed.tzinfo else parsed.replace(tzinfo=UTC)


def _parse_setting(text: str) -> tuple[str, str]:
    key, separator, value = text.partition("=")
    if not separator:
        raise argparse.ArgumentTypeError(f"expected KEY=VALUE, got {text!r}")
    return key, value
