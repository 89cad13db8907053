"""Subcommand registration and shared CLI options."""

from __future__ import annotations

from argparse import ArgumentTypeError, Namespace
from collections.abc import Callable, Sequence
from typing import Any

from pyspark.sql import SparkSession

Job = Callable[[SparkSession, Namespace], bool | None]
Option = tuple[str, dict[str, Any]]


def option(flag: str, description: str, **kwargs: Any) -> Option:
    """Define a subcommand argument; ``kwargs`` are passed to ``ArgumentParser.add_argument``."""
    return flag, {"help": description, **kwargs}


def name_and_value(setting: str) -> tuple[str, str]:
    """Split a ``name=value`` argument into its name and value."""
    name, separator, value = setting.partition("=")
    if not separator:
        raise ArgumentTypeError(f"{setting} is not of the form name=value")
    return name, value


class CommandRegistry:
    """Decorator that registers a job as a subcommand named after it. A job returning False causes a non-zero exit."""

    def __init__(self) -> None:
        self.registered: list[tuple[Job, Sequence[Option]]] = []

    def __call__(self, *options: Option) -> Callable[[Job], Job]:
        def register(job: Job) -> Job:
            self.registered.append((job, options))
            return job

        return register


SOURCE_OPTION = option("--source", "the folder of the input tables", required=True)
TARGET_OPTION = option(
    "--target", "the store that the job keeps its tables in", required=True
)
STREAMING_OPTIONS = (
    option(
        "--interval",
        "keep running, with a batch this often, such as '10 seconds'; by default stop when caught up",
    ),
    option("--files-per-batch", "the most files in one batch", type=int),
)
