"""The command line: run one operator with its production settings over a dataset folder."""

import argparse
from collections.abc import Sequence

from sunwake.llm import queries
from sunwake.llm.corpus import limit_arrow_batch_size
from sunwake.session import build_session

QUERIES = {
    query.__name__: query
    for query in (
        queries.token_file_index,
        queries.quality_scores,
        queries.near_duplicate_components,
        queries.packed_pieces,
        queries.removed_repeats,
        queries.benchmark_overlap,
        queries.license_labels,
        queries.rule_verdicts,
        queries.rule_ablations,
        queries.secret_spans,
        queries.rendered_dialogues,
        queries.dialogue_views,
        queries.archived_pages,
        queries.token_alignments,
        queries.whitened_embeddings,
    )
}


def main(argv: Sequence[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="python -m sunwake.llm", description=__doc__)
    parser.add_argument("query", choices=QUERIES)
    parser.add_argument(
        "dataset", help="the folder with documents.parquet and the other tables"
    )
    parser.add_argument(
        "output",
        help="a new folder for the result, as Parquet; an existing one is an error",
    )
    args = parser.parse_args(argv)
    spark = build_session()
    with limit_arrow_batch_size(spark):
        QUERIES[args.query](spark, args.dataset).write.parquet(args.output)
