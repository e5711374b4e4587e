"""``python -m tidemark.llm QUERY DATA OUTPUT`` runs a corpus query on a data folder and writes its result."""

import argparse
import inspect

from tidemark import build_session
from tidemark.llm import queries


def main() -> None:
    """Run the query specified on the command line in its own Spark session."""
    functions = inspect.getmembers(queries, inspect.isfunction)
    queries_by_name = {
        name: query
        for name, query in functions
        if not name.startswith("_")
        and list(inspect.signature(query).parameters) == ["spark", "sf_dir"]
    }
    query_help = "\n".join(
        f"{name}: {query.__doc__}" for name, query in queries_by_name.items()
    )
    parser = argparse.ArgumentParser(
        "tidemark.llm", epilog=query_help, formatter_class=argparse.RawTextHelpFormatter
    )
    parser.add_argument(
        "query",
        choices=queries_by_name,
        metavar="query",
        help="one of the queries below",
    )
    parser.add_argument("data", help="the folder of tables")
    parser.add_argument("output", help="a new folder for the result")
    args = parser.parse_args()
    with build_session(f"tidemark {args.query}") as spark:
        queries_by_name[args.query](spark, args.data).write.parquet(args.output)


if __name__ == "__main__":
    main()
