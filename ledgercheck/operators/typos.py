"""Fuzzy-match mistyped tracking numbers to returns without a cross join."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgercheck.operators.joins import lookup, semi_join
from ledgercheck.scratch import materialize

_NO_DELETION = 0


def suggest_tracking_numbers(
    checks: DataFrame, returns: DataFrame, min_length: int = 8
) -> DataFrame:
    """Suggest returns that are one edit away from each unmatched tracking number.

    Each return is indexed by its full number and every single-character deletion. An unmatched
    number looks up exactly the keys produced by reversing one edit. Join keys are hashed, so data
    volume is linear in the number's length; each match is then verified against the strings.
    """
    input_number = F.col("tracking_number")
    known_number = F.col("tracking_no")
    known_numbers = (
        returns.filter(known_number.isNotNull()).select(known_number).distinct()
    )
    input_numbers = (
        checks.filter(F.length(input_number) >= min_length)
        .select(input_number)
        .distinct()
    )
    unmatched = materialize(
        input_numbers.join(known_numbers, input_number == known_number, "anti")
    )
    candidates = _generate_correction_candidates(
        _filter_by_similar_length(unmatched, known_numbers)
    )
    deletion_index = _build_deletion_index(
        _filter_by_similar_length(known_numbers, unmatched)
    )
    matches = (
        lookup(deletion_index, candidates, "entry", "inner")
        .groupBy("typed_id", "real_id", "slip")
        .agg(F.min("place").alias("place"))
    )
    hashed_inputs = unmatched.withColumn("typed_id", F.xxhash64(input_number))
    hashed_returns = returns.select(
        "asro_code", known_number, F.xxhash64(known_number).alias("real_id")
    )
    candidate_pairs = lookup(
        lookup(matches, hashed_inputs, "typed_id"), hashed_returns, "real_id", "inner"
    )
    is_verified = F.exists(
        _correction_lookup_keys(),
        lambda key: (key.slip == F.col("slip"))
        & (key.rest == _deletion_variant(key.blank)),
    )
    return (
        candidate_pairs.filter(is_verified)
        .select(input_number, "asro_code", known_number, "slip")
        .distinct()
    )


def _filter_by_similar_length(
    numbers: DataFrame, other_numbers: DataFrame
) -> DataFrame:
    """Keep numbers whose length is within one of any length in ``other_numbers``.

    One edit changes the length by at most one, so the rest need no variants generated.
    """
    other_length = F.length(other_numbers.columns[0])
    lengths = other_numbers.select(
        F.explode(F.sequence(other_length - 1, other_length + 1)).alias("size")
    )
    return semi_join(
        numbers.withColumn("size", F.length(numbers.columns[0])), lengths, "size"
    )


def _build_deletion_index(known_numbers: DataFrame) -> DataFrame:
    return known_numbers.withColumn(
        "blank", F.explode(F.sequence(F.lit(_NO_DELETION), "size"))
    ).select(
        F.xxhash64("tracking_no").alias("real_id"),
        F.xxhash64("blank", _deletion_variant(F.col("blank"))).alias("entry"),
    )


def _deletion_variant(deletion_position: Column) -> Column:
    number = F.col("tracking_no")
    return F.when(deletion_position == _NO_DELETION, number).otherwise(
        _delete_char_at(number, deletion_position)
    )


def _generate_correction_candidates(input_numbers: DataFrame) -> DataFrame:
    return (
        input_numbers.withColumn(
            "place", F.explode(F.sequence(F.lit(1), F.col("size") + 1))
        )
        .select(
            F.xxhash64("tracking_number").alias("typed_id"),
            "place",
            F.inline(_correction_lookup_keys()),
        )
        .filter(F.col("rest").isNotNull())
        .select("typed_id", "place", "slip", F.xxhash64("blank", "rest").alias("entry"))
    )


def _correction_lookup_keys() -> Column:
    """Build the deletion index lookup key for each type of edit at position ``place``."""
    number = F.col("tracking_number")
    position = F.col("place")
    length = F.length(number)
    transposed = F.overlay(
        number, F.reverse(F.substring(number, position, 2)), position
    )

    def build_key(
        edit_type: str,
        is_applicable: Column,
        deletion_position: Column,
        variant: Column,
    ) -> Column:
        return F.struct(
            F.lit(edit_type).alias("slip"),
            deletion_position.alias("blank"),
            F.when(is_applicable, variant).alias("rest"),
        )

    return F.array(
        build_key(
            "changed", position <= length, position, _delete_char_at(number, position)
        ),
        build_key("dropped", F.lit(True), position, number),
        build_key(
            "extra",
            position <= length,
            F.lit(_NO_DELETION),
            _delete_char_at(number, position),
        ),
        build_key("swapped", position < length, F.lit(_NO_DELETION), transposed),
    )


def _delete_char_at(text: Column, position: Column) -> Column:
    return F.overlay(text, F.lit(""), position, F.lit(1))
