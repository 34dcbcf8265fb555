"""Run one corpus query from the command line, and save its result as Parquet."""

import argparse
from collections.abc import Sequence

from offerlens.llm import queries
from offerlens.session import build_session
from offerlens.sources.files import overwrite_dataset

COMMANDS = (
    queries.page_texts,
    queries.document_languages,
    queries.quality_verdicts,
    queries.quality_scores,
    queries.duplicate_groups,
    queries.secret_findings,
    queries.document_token_counts,
    queries.source_mix,
    queries.packed_sequences,
    queries.nearest_vectors,
)


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the command-line arguments and run the selected query."""
    parser = argparse.ArgumentParser("offerlens.llm", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="query")
    for query in COMMANDS:
        subparser = subparsers.add_parser(
            query.__name__, help=query.__doc__.replace("%", "%%")
        )
        subparser.set_defaults(query=query)
        subparser.add_argument("--data", required=True, help="folder of Parquet tables")
        subparser.add_argument("--output", required=True, help="folder for the result")
        subparser.add_argument(
            "--master", help="Spark master, unless spark-submit sets it"
        )
    args = parser.parse_args(argv)
    overwrite_dataset(args.query(build_session(args.master), args.data), args.output)


if __name__ == "__main__":
    main()
