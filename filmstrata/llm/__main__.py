"""Run one corpus job on a folder of Parquet tables and write its result."""

from argparse import ArgumentParser
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from filmstrata.llm import chat, queries
from filmstrata.session import build_session


def formatted_conversations(spark: SparkSession, folder: str) -> DataFrame:
    """Render each conversation with the default template, returning its text and loss mask spans."""
    return chat.render_conversations(
        chat.format_turns(queries.read_table(spark, folder, "conversations"))
    )


JOBS = {
    job.__name__: job
    for job in (
        queries.predicted_languages,
        queries.personal_data_spans,
        queries.exact_copies,
        queries.near_copies,
        queries.repeated_passages,
        queries.language_model_scores,
        queries.source_mix,
        queries.sampled_segmentations,
        queries.nearest_embeddings,
        formatted_conversations,
    )
}


def main(argv: Sequence[str] | None = None) -> None:
    parser = ArgumentParser(prog="python -m filmstrata.llm", description=__doc__)
    parser.add_argument("job", choices=JOBS)
    parser.add_argument(
        "--tables",
        required=True,
        help="the folder with documents.parquet and the other tables",
    )
    parser.add_argument("--output", required=True, help="a new folder for the result")
    args = parser.parse_args(argv)
    JOBS[args.job](build_session(f"filmstrata {args.job}"), args.tables).write.parquet(
        args.output
    )


if __name__ == "__main__":
    main()
