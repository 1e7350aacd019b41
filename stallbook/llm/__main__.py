"""CLI entry point: ``python -m stallbook.llm <query> --input <folder> --output <folder>``."""

import argparse
import inspect
from collections.abc import Sequence

from stallbook.llm import queries
from stallbook.session import build_session

QUERIES = (
    queries.url_verdicts,
    queries.page_texts,
    queries.toxicity_scores,
    queries.exact_duplicate_groups,
    queries.near_duplicate_groups,
    queries.repeated_passages,
    queries.benchmark_contamination,
    queries.formatted_conversations,
    queries.token_digests,
    queries.document_shards,
)


def main(argv: Sequence[str] | None = None) -> None:
    """Run one query over a directory of tables and write the result as Parquet."""
    parser = argparse.ArgumentParser(
        "stallbook.llm", description="Training data on Spark."
    )
    subparsers = parser.add_subparsers(required=True, metavar="QUERY")
    for query in QUERIES:
        description = inspect.getdoc(query).replace("``", "")
        subparser = subparsers.add_parser(
            query.__name__, help=description.splitlines()[0], description=description
        )
        subparser.set_defaults(query=query)
        subparser.add_argument("--input", required=True, help="folder with the tables")
        subparser.add_argument(
            "--output", required=True, help="new folder for the result"
        )
        subparser.add_argument(
            "--master", help="Spark master, if not set by spark-submit"
        )
    args = parser.parse_args(argv)

    spark = build_session(args.master)
    if args.query is queries.document_shards:
        args.query(spark, args.input, args.output)
    else:
        args.query(spark, args.input).write.parquet(args.output)


if __name__ == "__main__":
    main()
