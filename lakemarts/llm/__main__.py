"""Run a built-in corpus job on a directory of input tables."""

import argparse
import inspect
from collections.abc import Sequence

from lakemarts.llm import queries
from lakemarts.session import build_session

JOBS = (
    queries.archived_pages,
    queries.toxicity_scores,
    queries.jaccard_components,
    queries.embedding_components,
    queries.deduplicated_passages,
    queries.token_counts,
    queries.token_round_trips,
    queries.packed_sequences,
)


def main(argv: Sequence[str] | None = None) -> None:
    """Run the selected job, and preview its result or write it as Parquet."""
    parser = argparse.ArgumentParser(
        prog="python -m lakemarts.llm", description=__doc__
    )
    subparsers = parser.add_subparsers(required=True, metavar="job")
    for job in JOBS:
        subparser = subparsers.add_parser(job.__name__, help=inspect.getdoc(job))
        subparser.add_argument("--inputs", required=True, help="folder of input tables")
        subparser.add_argument(
            "--to", help="new folder to write the result to, as Parquet"
        )
        subparser.set_defaults(job=job)
    options = parser.parse_args(argv)
    result_df = options.job(build_session("lakemarts-llm"), options.inputs)
    if options.to:
        result_df.write.parquet(options.to)
    else:
        result_df.show()


if __name__ == "__main__":
    main()
