"""Build a CLI from functions: parameters become options and docstrings become help text."""

from __future__ import annotations

import argparse
import inspect
import logging
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from typing import Any

from pyspark.sql import SparkSession

from holdfast.session import start_session


@dataclass(frozen=True)
class CommandLine:
    """A CLI with one subcommand per job.

    Each job takes a SparkSession as its first argument. `options` maps the remaining parameter
    names to their argparse settings.
    """

    program: str
    description: str
    jobs: Sequence[Callable[..., Any]]
    options: Mapping[str, Mapping[str, Any]]

    def run(self, argv: Sequence[str] | None = None) -> None:
        """Parse the arguments, run the selected job and print its result, if any."""
        parsed_args = vars(self._parser().parse_args(argv))
        job = parsed_args.pop("job")
        logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
        logging.getLogger(__package__).setLevel(logging.INFO)
        result = job(
            SparkSession.getActiveSession() or start_session(job.__name__),
            **parsed_args,
        )
        if result is not None:
            print(result)

    def _parser(self) -> argparse.ArgumentParser:
        parser = argparse.ArgumentParser(
            prog=self.program, description=self.description
        )
        subparsers = parser.add_subparsers(required=True, metavar="JOB")
        for job in self.jobs:
            name = job.__name__.replace("_", "-")
            subparser = subparsers.add_parser(
                name, help=job.__doc__, description=job.__doc__
            )
            subparser.set_defaults(job=job)
            _spark, *parameters = inspect.signature(job).parameters.values()
            for parameter in parameters:
                required = parameter.default is parameter.empty
                subparser.add_argument(
                    f"--{parameter.name.replace('_', '-')}",
                    required=required,
                    default=None if required else parameter.default,
                    **self.options[parameter.name],
                )
        return parser
