"""CLI entry point: ``python -m crashworks.llm <query> --tables <folder> --output <folder>``."""

import argparse
from collections.abc import Sequence

from crashworks.llm import queries
from crashworks.session import create_session
from crashworks.storage.outputs import claim_output, get_overwrite_writer
from crashworks.storage.scratch import scratch_scope

QUERIES = {
    query.__name__: query
    for query in (
        queries.url_verdicts,
        queries.archived_pages,
        queries.languages,
        queries.quality_verdicts,
        queries.quality_scores,
        queries.toxicity_scores,
        queries.near_duplicates,
        queries.repeated_passages,
        queries.benchmark_overlap,
        queries.packed_sequences,
    )
}


def main(argv: Sequence[str] | None = None) -> None:
    """Run a query on Parquet tables and replace <output>/<query>.parquet by its result."""
    parser = argparse.ArgumentParser(prog="crashworks.llm", description=main.__doc__)
    parser.add_argument("query", choices=QUERIES)
    for option in ("tables", "output"):
        parser.add_argument(f"--{option}", required=True, metavar="FOLDER")
    args = parser.parse_args(argv)
    spark = create_session(f"crashworks {args.query}")
    path = claim_output(spark, args.output, f"{args.query}.parquet")
    with scratch_scope():
        get_overwrite_writer(QUERIES[args.query](spark, args.tables), path).parquet(
            path
        )


if __name__ == "__main__":
    main()
