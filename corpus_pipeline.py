"""Pipeline that turns raw documents into packed training sequences.

Each stage takes the session, the previous stage's output and the source table directory. Its
result is materialized as Parquet and read back by the next stage, so losing an executor never
recomputes an earlier stage.

Every stage drops rows with a null ``doc_id``, treats null text as empty, and returns no rows for
empty input. All stages except the last preserve the input columns, regardless of their names.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgercheck.llm.corpus import is_held_out
from ledgercheck.llm.decontamination import drop_contaminated
from ledgercheck.llm.jobs import PACKED_END_ID, TOXIC_FROM, read_table
from ledgercheck.llm.lines import dedup_lines
from ledgercheck.llm.packing import pack_documents, explode_sequence_pieces
from ledgercheck.llm.simhash import drop_near_duplicates
from ledgercheck.llm.tokenizing import default_tokenizer
from ledgercheck.llm.toxicity import drop_toxic, fit_toxicity
from ledgercheck.scratch import (
    WorkingSpace,
    materialize,
    new_output_folder,
    replace_materialized,
)


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents flagged by a model trained on ``labels``, including all their duplicates."""
    model = fit_toxicity(
        docs, read_table(spark, sf_dir, "labels").filter(~is_held_out())
    )
    return drop_toxic(docs, model, TOXIC_FROM)


def remove_shared_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep each shared line only in its first document and update ``n_chars``. Keeps all rows."""
    deduped_df = dedup_lines(docs).select("row.*")
    if "n_chars" not in docs.columns:
        return deduped_df
    return deduped_df.withColumn(
        "n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)
    )


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the row with the smallest id in each SimHash cluster. Empty texts form one cluster."""
    return drop_near_duplicates(docs, shingle_words=4, radius=4)


def remove_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain a ``benchmark`` item, including all their duplicates."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack all rows, duplicates included. Return each piece's token ids and sequence position."""
    return explode_sequence_pieces(
        pack_documents(docs, default_tokenizer(), end_id=PACKED_END_ID)
    )


STAGES = [
    ("toxicity", remove_toxic),
    ("line_dedup", remove_shared_lines),
    ("simhash_near_dedup", remove_near_duplicates),
    ("benchmark_decontamination", remove_benchmark_leaks),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str, output_dir: str | None = None) -> DataFrame:
    """Run all stages on ``documents`` and write the final result to a new folder.

    Writes to ``output_dir``, or by default to a folder under ``spark.checkpoint.dir``. Each
    intermediate result is released once it has been read.
    """
    output_path = output_dir or new_output_folder(spark)
    first_stage, *middle_stages, last_stage = (stage for _, stage in STAGES)
    with WorkingSpace():
        docs = materialize(
            first_stage(spark, read_table(spark, sf_dir, "documents"), sf_dir)
        )
        for stage in middle_stages:
            docs = replace_materialized(docs, stage(spark, docs, sf_dir))
        last_stage(spark, docs, sf_dir).write.parquet(output_path)
    return spark.read.parquet(output_path)
