"""Run a named corpus query on a folder of Parquet tables and save its result."""

from argparse import ArgumentParser
from collections.abc import Sequence

from tallygrove.llm import queries
from tallygrove.session import session_builder
from tallygrove.sources.sinks import write_table

QUERIES = (
    queries.toxicity_scores,
    queries.quality_scores,
    queries.bloom_lm_scores,
    queries.simhash_groups,
    queries.benchmark_contamination,
    queries.credential_spans,
    queries.pseudonymized_documents,
    queries.viterbi_token_counts,
    queries.hilbert_packing,
)


def main(argv: Sequence[str] | None = None) -> None:
    parser = ArgumentParser(prog="python -m tallygrove.llm", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="query")
    for query in QUERIES:
        subparser = subparsers.add_parser(query.__name__, help=query.__doc__)
        subparser.add_argument("data_dir", help="the folder of Parquet tables")
        subparser.add_argument(
            "output", help="where the result replaces an earlier one"
        )
        subparser.set_defaults(query=query)
    args = parser.parse_args(argv)
    write_table(args.query(session_builder().getOrCreate(), args.data_dir), args.output)


if __name__ == "__main__":
    main()
