"""Run a named corpus query: ``python -m watchfloor.llm QUERY CORPUS [--output FOLDER]``."""

import inspect
from argparse import ArgumentParser, RawDescriptionHelpFormatter
from collections.abc import Sequence

from pyspark.sql import SparkSession

from watchfloor.llm import queries
from watchfloor.sources.stores import ParquetStore

QUERIES = {
    name: member
    for name, member in vars(queries).items()
    if inspect.isfunction(member)
    and member.__module__ == queries.__name__
    and not name.startswith("_")
}


def main(argv: Sequence[str] | None = None) -> None:
    """Run one query and show its first rows. Spark configuration is supplied externally."""
    query_help = "\n".join(
        f"{name}: {inspect.getdoc(query)}" for name, query in QUERIES.items()
    )
    parser = ArgumentParser(
        prog="watchfloor.llm",
        epilog=query_help,
        formatter_class=RawDescriptionHelpFormatter,
    )
    parser.add_argument(
        "query", choices=QUERIES, metavar="query", help="one of the queries below"
    )
    parser.add_argument("corpus", help="folder of the corpus tables")
    parser.add_argument(
        "--output",
        help="write the whole result as Parquet to a subfolder of this folder",
    )
    args = parser.parse_args(argv)
    spark = SparkSession.builder.appName(f"watchfloor {args.query}").getOrCreate()
    result = QUERIES[args.query](spark, args.corpus)
    (
        ParquetStore(spark, args.output).write(args.query, result)
        if args.output
        else result
    ).show()


if __name__ == "__main__":
    main()
