"""Run a corpus query on a data directory and write the result as Parquet."""

import argparse
import inspect
from collections.abc import Sequence

from pyspark.sql import DataFrame

from basketwise.llm import queries
from basketwise.session import create_session
from basketwise.sources.scratch import scratch_scope

QUERIES = {
    name: function
    for name, function in inspect.getmembers(queries, inspect.isfunction)
    if function.__module__ == queries.__name__
    and inspect.signature(function).return_annotation is DataFrame
}


@scratch_scope()
def main(argv: Sequence[str] | None = None) -> None:
    query_help = "\n".join(
        f"{name}: {inspect.getdoc(function)}" for name, function in QUERIES.items()
    )
    parser = argparse.ArgumentParser(
        "basketwise.llm",
        description=__doc__,
        epilog=query_help,
        formatter_class=argparse.RawDescriptionHelpFormatter,
    )
    parser.add_argument(
        "query", choices=QUERIES, metavar="query", help="one of those below"
    )
    parser.add_argument("data", help="the folder that holds the corpus tables")
    parser.add_argument("output", help="a new folder for the result")
    args = parser.parse_args(argv)
    QUERIES[args.query](create_session(), args.data).write.parquet(args.output)


if __name__ == "__main__":
    main()
