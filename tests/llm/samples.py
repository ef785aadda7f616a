"""Small test corpora. All texts are synthetic."""

from __future__ import annotations

from random import Random

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Column names that the operators use internally, plus one that needs quoting.
CLASHING_NAMES = """
    row text_hash score lines line dropped count shard size weight kind start hash fingerprint
    component_id repeat toxic partition windows guess _lane a.b
""".split()

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "x",
    "\n\nonly line\n",
    "Ünï Ç É İ ß 漢字かな 😀 nbsp  em  next\u0085 end",
    "nul\x00byte <|endoftext|> it's  two  spaces,then.no space...  ",
]


def random_text(
    seed: int, n_words: int, alphabet: str = "abcdefghijklmnopqrstuvwxyz"
) -> str:
    rng = Random(seed)
    return " ".join(
        "".join(rng.choices(alphabet, k=rng.randint(4, 8))) for _ in range(n_words)
    )


def make_documents(spark: SparkSession, rows) -> DataFrame:
    """Build a documents DataFrame with extra columns so every test covers name collisions."""
    pairs = [
        row if isinstance(row, tuple) else (index, row)
        for index, row in enumerate(rows)
    ]
    ids = pa.array([doc_id for doc_id, _ in pairs], pa.int64())
    texts = pa.array([text for _, text in pairs], pa.string())
    extra_columns = (F.lit("extra").alias(name) for name in CLASHING_NAMES)
    return spark.createDataFrame(pa.table({"doc_id": ids, "text": texts})).select(
        "*", *extra_columns
    )


def write_corpus(corpus_dir, **tables: DataFrame) -> str:
    for name, df in tables.items():
        df.write.parquet(str(corpus_dir / f"{name}.parquet"))
    return str(corpus_dir)
