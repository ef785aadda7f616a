"""Credential detection, including credentials that are only identifiable from co-occurring parts.

A credential has up to three parts: an identifier, a secret and an endpoint. High-confidence parts
are reported on their own. Low-confidence parts, such as a user name, a URL or a random-looking
string, are reported only when a complementary part occurs nearby in the same scope. A scope ends
at a blank line, a ``[section]`` header or a ``---`` rule.

All steps are DataFrame operations, and only positions are shuffled, never texts or secrets.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgercheck.llm.corpus import DOCUMENT_KEY, select_texts
from ledgercheck.scratch import materialize

IDENTIFIER = "identifier"
SECRET = "secret"
ENDPOINT = "endpoint"


@dataclass(frozen=True)
class CredentialPattern:
    """Detection rule for one kind of credential part.

    ``pattern`` must have exactly one capture group, which holds the part and ends the match.
    ``completed_by`` lists the complementary roles, and ``telling`` marks a high-confidence kind.
    """

    name: str
    role: str
    pattern: str
    completed_by: tuple[str, ...] = ()
    min_length: int = 1
    telling: bool = False


_ASSIGNMENT_PATTERN = r"""["']?\x20*[:=]\x20*["']?"""
_VALUE_PATTERN = r"""([^\s"',;&]+)"""
_BASE64_CHAR = "[A-Za-z0-9+/_-]"
_URL_COMPONENT_CHAR = r"[^\s:/@]"

CREDENTIAL_PATTERNS = (
    CredentialPattern(
        "assign",
        SECRET,
        rf"(?i:password|passwd|secret|token|api_?key){_ASSIGNMENT_PATTERN}([A-Za-z0-9+/_.=-]+)",
        (IDENTIFIER, ENDPOINT),
        min_length=6,
        telling=True,
    ),
    CredentialPattern(
        "access", IDENTIFIER, "(AKIA[A-Z0-9]{16,})", (SECRET,), telling=True
    ),
    CredentialPattern(
        "hex", SECRET, "([0-9a-f]{24,})", (IDENTIFIER, ENDPOINT), telling=True
    ),
    CredentialPattern(
        "opaque",
        SECRET,
        rf"(?<!{_BASE64_CHAR})(?={_BASE64_CHAR}{{32}})"
        rf"(?={_BASE64_CHAR}*[a-z])(?={_BASE64_CHAR}*[A-Z])(?={_BASE64_CHAR}*[0-9])({_BASE64_CHAR}+={{0,2}})",
        (IDENTIFIER,),
    ),
    CredentialPattern(
        "password",
        SECRET,
        rf"(?<![A-Za-z])(?i:pass(?:word|wd|phrase)?|pwd|pin){_ASSIGNMENT_PATTERN}{_VALUE_PATTERN}",
        (IDENTIFIER, ENDPOINT),
        min_length=3,
    ),
    CredentialPattern(
        "url_password",
        SECRET,
        rf"://{_URL_COMPONENT_CHAR}*+:([^\s/@]++)(?=@)",
        (IDENTIFIER, ENDPOINT),
    ),
    CredentialPattern(
        "user",
        IDENTIFIER,
        rf"(?<![A-Za-z])(?i:user(?:_?name)?|login|uid|(?:client|app|key|account)_?id){_ASSIGNMENT_PATTERN}{_VALUE_PATTERN}",
        (SECRET,),
    ),
    CredentialPattern(
        "url_user",
        IDENTIFIER,
        rf"://({_URL_COMPONENT_CHAR}++)(?=:[^\s/@]++@)",
        (SECRET,),
    ),
    CredentialPattern(
        "endpoint",
        ENDPOINT,
        r"(?:://(?:[^\s/@]++@)?+"
        rf"|(?<![A-Za-z])(?i:host(?:name)?|server|endpoint){_ASSIGNMENT_PATTERN}(?![\w+]++://))"
        r"([A-Za-z0-9][A-Za-z0-9.-]*[A-Za-z0-9](?::[0-9]{2,5})?)",
        (SECRET,),
    ),
)

_SCOPE_END = CredentialPattern(
    "scope_end", "", r"(\n)[ \t]*+(?:\[[^\]\n]*+\]|-{3,}+)?[ \t\r]*+(?=\n)"
)


def find_credentials(documents: DataFrame, *, max_distance: int = 200) -> DataFrame:
    """Return one row per detected credential part.

    Each row has ``doc_id``, ``text_hash``, ``kind``, ``role``, ``start`` and ``end``. Positions
    are zero-based code point offsets, with ``end`` exclusive. Matches of one kind are leftmost and
    non-overlapping; different kinds may overlap. ``linked_kinds`` lists the complementary parts
    within ``max_distance`` code points, and can be empty only for a high-confidence kind. A
    low-confidence part with the same span as a high-confidence one is dropped. ``match_start`` is
    the start of the full regex match, including any prefix such as ``password=``.

    Null and empty texts yield no parts, and rows with a null id are dropped. Duplicate rows are
    reported once. Other columns are ignored.
    """
    if max_distance < 1:
        raise ValueError("reach must be at least 1")
    parts = materialize(_parts(documents))
    empty_array = F.array().cast("array<string>")
    return (
        parts.join(
            _join_nearby_parts(parts, max_distance),
            [*DOCUMENT_KEY, "kind", "start"],
            "left",
        )
        .filter(F.col("telling") | F.col("linked_kinds").isNotNull())
        .withColumn("linked_kinds", F.coalesce("linked_kinds", empty_array))
        .select(
            *DOCUMENT_KEY, "kind", "role", "start", "end", "linked_kinds", "match_start"
        )
    )


def _parts(documents: DataFrame) -> DataFrame:
    """Extract all candidate parts with their positions and scope index."""
    # Every link involves a secret, so skip documents with no secret or high-confidence match.
    prefilter_kinds = [
        kind for kind in CREDENTIAL_PATTERNS if kind.telling or kind.role == SECRET
    ]
    is_candidate = reduce(
        or_, (F.col("text").rlike(kind.pattern) for kind in prefilter_kinds)
    )
    document_window = Window.partitionBy(DOCUMENT_KEY)
    kind_window = Window.partitionBy(*DOCUMENT_KEY, "kind").orderBy("number")
    span_window = Window.partitionBy(*DOCUMENT_KEY, "start", "end")
    is_scope_end = F.col("kind") == _SCOPE_END.name
    position_columns = ["match_start", "start", "end"]
    return (
        select_texts(documents.filter(is_candidate))
        .select(
            *DOCUMENT_KEY,
            F.inline(
                F.concat(*map(_extract_matches, (*CREDENTIAL_PATTERNS, _SCOPE_END)))
            ),
        )
        .distinct()
        .repartition(*DOCUMENT_KEY)
        .withColumn("end", F.sum("advance").over(kind_window))
        .withColumn("start", F.col("end") - F.col("length"))
        .withColumn("match_start", F.col("end") - F.col("match_length"))
        .filter("long_enough")
        .withColumn(
            "scope", F.count_if(is_scope_end).over(document_window.orderBy("start"))
        )
        .withColumn("told", F.max("telling").over(span_window))
        .filter(~is_scope_end & (F.col("telling") | ~F.col("told")))
        .select(
            *DOCUMENT_KEY,
            "scope",
            "kind",
            "role",
            "completed_by",
            "telling",
            *position_columns,
        )
    )


def _extract_matches(kind: CredentialPattern) -> Column:
    """Return an array of the pattern's matches in text order.

    ``advance`` is the number of code points from the previous match's end to this match's end.
    """
    pattern = F.lit(kind.pattern)
    segments = F.arrays_zip(
        F.split("text", kind.pattern, -1).alias("gap"),
        F.regexp_extract_all("text", pattern, 0).alias("match"),
        F.regexp_extract_all("text", pattern, 1).alias("part"),
    )
    return F.transform(
        F.filter(segments, lambda segment: segment["match"].isNotNull()),
        lambda segment, index: F.struct(
            F.lit(kind.name).alias("kind"),
            F.lit(kind.role).alias("role"),
            F.lit(list(kind.completed_by)).cast("array<string>").alias("completed_by"),
            F.lit(kind.telling).alias("telling"),
            index.alias("number"),
            (F.length(segment["gap"]) + F.length(segment["match"])).alias("advance"),
            F.length(segment["match"]).alias("match_length"),
            F.length(segment["part"]).alias("length"),
            (F.length(segment["part"]) >= kind.min_length).alias("long_enough"),
        ),
    )


def _join_nearby_parts(parts: DataFrame, max_distance: int) -> DataFrame:
    """Collect the kinds of the complementary parts near each part in the same scope.

    This is a range join, implemented as an equi-join on bins of ``max_distance`` code points. Each
    bin holds a bounded number of parts, so the cost stays linear even in a text full of matches.
    """

    def explode_bins(margin: int) -> Column:
        first = F.col("start") - margin
        last = F.col("end") + margin
        return F.explode(
            F.sequence(F.floor(first / max_distance), F.floor(last / max_distance))
        ).alias("stretch")

    scope_key = [*DOCUMENT_KEY, "scope"]
    binned_parts = parts.select("*", explode_bins(max_distance))
    other = F.struct("kind", "role", "start", "end").alias("other")
    gap = F.greatest(
        F.col("other.start") - F.col("end"), F.col("start") - F.col("other.end")
    )
    return (
        binned_parts.join(
            parts.select(*scope_key, other, explode_bins(0)), [*scope_key, "stretch"]
        )
        .filter(
            F.array_contains("completed_by", F.col("other.role"))
            & gap.between(0, max_distance)
        )
        .groupBy(*DOCUMENT_KEY, "kind", "start")
        .agg(F.array_sort(F.collect_set("other.kind")).alias("linked_kinds"))
    )
