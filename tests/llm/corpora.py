"""Helpers for building small test corpora. All text is synthetic."""

import random
import re
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

DOCUMENTS_SCHEMA = pa.schema(
    dict(
        doc_id=pa.int64(),
        text=pa.string(),
        lang=pa.string(),
        source=pa.string(),
        n_chars=pa.int64(),
    )
)
LABELS_SCHEMA = pa.schema(dict(doc_id=pa.int64(), quality=pa.int32(), toxic=pa.int32()))

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n\x0b\x0c\r",
    "one",
    " one",
    "One  two",
    "a\x00b \x1c\xa0c d",
    "É é İ ß é 𠀋𠀋 😀",
    "line\nline\n\n\n line\nline\r\nline\r",
]


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def generate_text(
    seed: int, num_words: int, syllables: str = "ta ri mo sen vul ka dor e pli an"
) -> str:
    rng = random.Random(seed)
    syllable_list = syllables.split()
    words = (
        "".join(rng.choices(syllable_list, k=rng.randint(1, 4)))
        for _ in range(num_words)
    )
    return "".join(
        word + rng.choice([" "] * 12 + [", ", ". ", ".\n"]) for word in words
    ).strip()


def numbered(texts: list[str | None], **common_fields) -> list[dict]:
    return [
        dict(doc_id=doc_id, text=text, **common_fields)
        for doc_id, text in enumerate(texts)
    ]


def create_docs_df(spark: SparkSession, rows: list[dict]) -> DataFrame:
    return spark.createDataFrame(
        pa.Table.from_pylist(rows, DOCUMENTS_SCHEMA)
    ).repartition(2)


def write_corpus(
    output_dir: Path, documents: list[dict], labels: list[dict] = ()
) -> str:
    pq.write_table(
        pa.Table.from_pylist(documents, DOCUMENTS_SCHEMA),
        output_dir / "documents.parquet",
    )
    pq.write_table(
        pa.Table.from_pylist(list(labels), LABELS_SCHEMA), output_dir / "labels.parquet"
    )
    return str(output_dir)
