"""Five-stage pipeline that turns raw documents into packed training sequences, materializing each stage's output.

Every stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the directory containing the corpus tables, and
returns an empty result for empty input. All stages but the last preserve the input columns, regardless of
their names. Null text is treated as empty, and there is no limit on text length. Stages that send text to Python
workers call ``use_small_batches`` on the session, because an executor retains memory from every stage it has run.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from watchmill import build_session
from watchmill.llm.corpus import read_documents
from watchmill.llm.exact_dedup import drop_exact_duplicates
from watchmill.llm.mixing import mix_sources, materialize_mix
from watchmill.llm.packing import assemble_sequences, pack_pieces
from watchmill.llm.quality import keep_good_documents
from watchmill.llm.queries import (
    SEQUENCE_TOKENS,
    train_quality_model,
    build_cyclic_weights,
    build_training_pieces,
)
from watchmill.llm.simhash import drop_near_duplicates
from watchmill.llm.texts import BATCH_BYTES_CONFIG_KEY, use_small_batches
from watchmill.sources.scratch import materialize


def filter_by_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents scored below 0.5 by a classifier trained on the labels in ``sf_dir``.

    If there are no labels, all rows are kept.
    """
    use_small_batches(spark)
    return keep_good_documents(docs, train_quality_model(spark, sf_dir))


def remove_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate on whitespace-normalized text, keeping the smallest ID in each group.

    Duplicate rows are collapsed to one. Rows with a null ID are kept.
    """
    return drop_exact_duplicates(docs)


def remove_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop near-duplicates, keeping the smallest ID in each connected component of similar SimHash fingerprints.

    Duplicate rows are collapsed to one. Rows with a null ID are kept.
    """
    use_small_batches(spark)
    return drop_near_duplicates(docs, shingle_words=3, max_distance=3)


def mix_to_target_weights(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Downsample or upsample each source, including the null source, to its target share of the word count.

    A document may be emitted up to three times, emitted in part, or dropped. Documents with no words are dropped.
    """
    mixed_df = materialize_mix(docs, mix_sources(docs, build_cyclic_weights(docs)))
    char_count_cols = {
        name: F.length("text").cast(dtype)
        for name, dtype in docs.dtypes
        if name == "n_chars"
    }
    return mixed_df.withColumns(char_count_cols)


def pack_into_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Split every input row, including duplicates, into pieces and pack them into training sequences.

    Returns one row per piece, with its token ``ids`` and its position in a sequence.
    """
    use_small_batches(spark)
    return pack_pieces(build_training_pieces(docs), SEQUENCE_TOKENS)


STAGES = [
    ("quality_classifier", filter_by_quality),
    ("exact_dedup", remove_exact_copies),
    ("simhash_near_dedup", remove_near_copies),
    ("source_mixing", mix_to_target_weights),
    ("best_fit_packing", pack_into_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply ``STAGES`` to the documents in ``sf_dir``, writing each stage's output to Parquet for the next to read.

    The session configuration is restored afterwards.
    """
    docs = read_documents(spark, sf_dir)
    original_batch_bytes = spark.conf.get(BATCH_BYTES_CONFIG_KEY, None)
    try:
        for _, stage in STAGES:
            docs = materialize(stage(spark, docs, sf_dir))
    finally:
        if original_batch_bytes is None:
            spark.conf.unset(BATCH_BYTES_CONFIG_KEY)
    return docs


def main(argv: list[str] | None = None) -> None:
    """Run the pipeline and write one row per training sequence."""
    parser = argparse.ArgumentParser(
        description="Turn a corpus into packed training sequences."
    )
    parser.add_argument(
        "data_dir", help="the folder with documents.parquet and labels.parquet"
    )
    parser.add_argument("out", help="a new Parquet folder for the sequences")
    parser.add_argument(
        "--master", help="Spark master, such as local[8]; leave out under spark-submit"
    )
    args = parser.parse_args(argv)
    assemble_sequences(run(build_session(args.master), args.data_dir)).write.parquet(
        args.out
    )


if __name__ == "__main__":
    main()
