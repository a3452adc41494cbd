"""Run one corpus query over a folder of Parquet tables and store its result."""

import argparse
import inspect
from collections.abc import Sequence

from cartlens.llm import queries
from cartlens.session import build_session


def main(argv: Sequence[str] | None = None) -> None:
    functions = inspect.getmembers(queries, inspect.isfunction)
    queries_by_name = {
        name: func
        for name, func in functions
        if "sf_dir" in inspect.signature(func).parameters
    }
    parser = argparse.ArgumentParser(prog="cartlens.llm", description=__doc__)
    parser.add_argument(
        "query", choices=queries_by_name, metavar="query", help="%(choices)s"
    )
    parser.add_argument("input", help="folder of the tables")
    parser.add_argument("output", help="new folder for the result")
    args = parser.parse_args(argv)
    queries_by_name[args.query](
        build_session(f"cartlens-{args.query}"), args.input
    ).write.parquet(args.output)


if __name__ == "__main__":
    main()
