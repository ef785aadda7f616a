"""Cross-document line deduplication, for boilerplate such as menus, footers and licences.

Lines are counted by hash, and only the positions to drop are joined back to the documents. The
texts themselves are shuffled at most once. Hot keys, such as a line found in a third of all
documents, are salted to avoid skew.
"""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase, whitespace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgercheck.llm.corpus import DOCUMENT_KEY, hash128, select_texts, wrap_rows
from ledgercheck.operators.joins import lookup
from ledgercheck.operators.salting import find_hot_keys, salted_join
from ledgercheck.scratch import WorkingSpace, materialize


def dedup_lines(
    documents: DataFrame, *, min_length: int = 10, min_documents: int = 2
) -> DataFrame:
    """Remove lines that are duplicated across documents.

    Each output row has the input ``row`` with its remaining text, the original line count
    ``n_lines``, and ``n_dropped``.

    Lines are split on ``\\n`` and compared ignoring surrounding ASCII whitespace and the case of
    A-Z. A line of at least ``min_length`` code points that occurs in ``min_documents`` or more
    documents is kept only in the one with the smallest id, which retains all its occurrences.

    A null or empty text counts as one empty line and is unchanged; a text that loses all its lines
    becomes empty. Rows with a null id are dropped. Rows that share an id count as one document, and
    each is returned. Other columns pass through inside ``row``.
    """
    with WorkingSpace() as scratch:
        drop_positions = scratch.keep(
            _find_duplicate_line_positions(documents, min_length, min_documents)
        )
    split_documents = lookup(wrap_rows(documents), drop_positions, DOCUMENT_KEY).select(
        "row", "dropped", _lines(F.coalesce("row.text", F.lit(""))).alias("lines")
    )
    retained_lines = F.zip_with(
        "lines",
        _positions_to_mask("dropped"),
        lambda line, flag: F.when(flag.isNull(), line),
    )
    deduplicated_text = F.array_join(retained_lines, "\n")
    text = F.when(F.col("dropped").isNull(), F.col("row.text")).otherwise(
        deduplicated_text
    )
    return split_documents.select(
        F.col("row").withField("text", text).alias("row"),
        F.size("lines").cast("long").alias("n_lines"),
        F.zeroifnull(F.array_size("dropped")).cast("long").alias("n_dropped"),
    )


def _find_duplicate_line_positions(
    documents: DataFrame, min_length: int, min_documents: int
) -> DataFrame:
    lines = materialize(
        select_texts(documents)
        .select(
            *DOCUMENT_KEY, F.posexplode(_lines(F.col("text"))).alias("position", "line")
        )
        .withColumn("line", F.btrim("line", F.lit(whitespace)))
        .filter(F.length("line") >= min_length)
        .withColumn("line", hash128(_lower_ascii(F.col("line"))))
    )
    duplicates = materialize(
        lines.groupBy("line")
        .agg(
            F.count_distinct("doc_id").alias("holders"), F.min("doc_id").alias("owner")
        )
        .filter(F.col("holders") >= min_documents)
    )
    return (
        salted_join(
            lines,
            duplicates,
            "line",
            find_hot_keys(duplicates, "line", "holders"),
            F.col("doc_id"),
        )
        .filter("doc_id <> owner")
        .groupBy(DOCUMENT_KEY)
        .agg(F.sort_array(F.collect_set("position")).alias("dropped"))
    )


def _positions_to_mask(positions: str) -> Column:
    """Build a mask array that is true at the given ascending positions and null between them."""

    def build_segment(position: Column, previous: Column) -> Column:
        gap = F.zeroifnull(position - previous - 1)
        return F.array_append(
            F.array_repeat(F.lit(None).cast("boolean"), gap), position >= 0
        )

    return F.flatten(
        F.zip_with(positions, F.array_prepend(positions, -1), build_segment)
    )


def _lines(text: Column) -> Column:
    return F.split(text, "\n", -1)


def _lower_ascii(line: Column) -> Column:
    """Lowercase A-Z only. ASCII-only lines use ``lower``, which is equivalent and much faster."""
    return F.when(F.length(line) == F.octet_length(line), F.lower(line)).otherwise(
        F.translate(line, ascii_uppercase, ascii_lowercase)
    )
