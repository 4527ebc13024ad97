"""Process raw documents into packed training sequences."""

from __future__ import annotations

from argparse import ArgumentParser

from pyspark.sql import DataFrame, SparkSession

from tickwarden.llm import stages
from tickwarden.llm.queries import read_table
from tickwarden.session import build_session
from tickwarden.sources.scratch import scratch_scope

STAGES = [
    ("language_id", stages.keep_known_languages),
    ("line_dedup", stages.drop_repeated_lines),
    ("simhash_near_dedup", stages.drop_near_duplicates),
    ("source_mixing", stages.mix_sources),
    ("best_fit_packing", stages.pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply ``STAGES`` to the documents table in ``sf_dir`` and return the pieces of the packed sequences."""
    return stages.run_stages(STAGES, read_table(spark, sf_dir, "documents"), sf_dir)


def main() -> None:
    """Run the pipeline from the command line."""
    parser = ArgumentParser(description=__doc__)
    parser.add_argument("data_dir", help="folder that holds documents.parquet")
    parser.add_argument("output", help="new folder for the packed pieces")
    args = parser.parse_args()
    with scratch_scope():
        run(build_session("corpus pipeline"), args.data_dir).write.parquet(args.output)


if __name__ == "__main__":
    main()
