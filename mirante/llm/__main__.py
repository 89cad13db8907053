"""Run a predefined corpus query: ``python -m mirante.llm QUERY --source FOLDER --output FOLDER``."""

import inspect
from argparse import ArgumentParser
from collections.abc import Sequence

from mirante.llm import queries
from mirante.session import build_session

QUERIES = {
    name: query
    for name, query in inspect.getmembers(queries, inspect.isfunction)
    if query.__module__ == queries.__name__ and not name.startswith("_")
}


def main(argv: Sequence[str] | None = None) -> None:
    parser = ArgumentParser(
        prog="mirante.llm",
        description="Run a query over a corpus and write its result.",
    )
    parser.add_argument("query", choices=QUERIES)
    parser.add_argument(
        "--source", required=True, help="the folder of the input tables"
    )
    parser.add_argument(
        "--output", required=True, help="a new folder for the result, as Parquet"
    )
    args = parser.parse_args(argv)
    QUERIES[args.query](build_session(), args.source).write.parquet(args.output)


if __name__ == "__main__":
    main()
