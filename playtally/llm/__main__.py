"""Apply one corpus operator to a data folder, and store its result as Parquet."""

import argparse
from collections.abc import Sequence

from playtally.llm import queries
from playtally.session import open_session

COMMANDS = {
    "pseudonyms": queries.pseudonymised_documents,
    "toxicity": queries.toxicity_scores,
    "language": queries.document_languages,
    "extraction": queries.page_texts,
    "url-filter": queries.page_verdicts,
    "neighbours": queries.embedding_neighbours,
    "decontamination": queries.contaminated_documents,
    "near-duplicates": queries.duplicate_groups,
    "boilerplate": queries.stripped_documents,
    "mixing": queries.training_mixture,
}


def main(argv: Sequence[str] | None = None) -> None:
    parser = argparse.ArgumentParser(
        prog="python -m playtally.llm", description=__doc__
    )
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="COMMAND")
    for name, query in COMMANDS.items():
        subparser = subparsers.add_parser(
            name, help=query.__doc__, description=query.__doc__
        )
        subparser.add_argument(
            "data", help="a folder with the tables, each as NAME.parquet"
        )
        subparser.add_argument("output", help="an unused path for the result")
    args = parser.parse_args(argv)
    spark = open_session(f"corpus {args.command}")
    COMMANDS[args.command](spark, args.data).write.parquet(args.output)


if __name__ == "__main__":
    main()
