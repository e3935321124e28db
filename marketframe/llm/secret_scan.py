"""Detect credentials and distinguish widely copied examples from secrets with a single owner.

Regular expressions find candidates. Distinct repositories and owners are then counted for each
candidate's hash across the corpus: a tutorial key appears in many, while a leaked key does not.
The implementation uses only built-in Spark functions.
"""

from dataclasses import dataclass
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_distinct,
    array_join,
    arrays_zip,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    inline,
    length,
    lit,
    make_valid_utf8,
    octet_length,
    regexp_extract_all,
    sha2,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
)

from marketframe.llm.joins import (
    with_hash_join_hint,
    skew_safe_join,
    materialize_to_parquet,
)


@dataclass(frozen=True)
class SecretDetector:
    """Detects one kind of secret: ``value`` matches the secret and ``lead`` its required prefix.

    ``hint`` is a cheaper prefilter pattern that must match every text the full pattern matches.
    Matches from a ``certain`` detector are always reported; other matches are reported unless they
    are examples or placeholders.
    """

    kind: str
    value: str
    lead: str = ""
    hint: str = ""
    certain: bool = False

    @property
    def pattern(self) -> str:
        """The full regex, with the secret as its only capture group."""
        return f"{self.lead}({self.value})"

    def occurs_in(self, text: Column) -> Column:
        """Return a boolean column that is true where ``text`` contains a match."""
        has_match = text.rlike(self.pattern)
        return text.rlike(self.hint) & has_match if self.hint else has_match


DETECTORS = (
    SecretDetector(
        "assign",
        "[A-Za-z0-9+/_.=-]+",
        lead=r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?""",
        hint="[:=]",
        certain=True,
    ),
    SecretDetector("access", "AKIA[A-Z0-9]{16,}", hint="AKIA", certain=True),
    SecretDetector("hex", "[0-9a-f]{24,}", certain=True),
    SecretDetector("url_password", r"[^\s/@]++(?=@)", lead=r"://[^\s:/@]++:"),
    SecretDetector(
        "private_key",
        r"[A-Za-z0-9+/=\s]{40,}",
        lead=r"-----BEGIN [A-Z ]{0,20}PRIVATE KEY-----\s*+",
    ),
    SecretDetector(
        "opaque",
        r"(?<![\w+-])(?=[\w+-]{24})(?=[\w+-]*?\d)(?=[\w+-]*?[a-z])(?=[\w+-]*?[A-Z])[\w+-]+",
        hint=r"\d",
    ),
)
MIN_SECRET_LENGTH = 6

# Keywords that documentation uses to mark a value as a placeholder.
_PLACEHOLDER_PATTERN = (
    "(?i)example|sample|dummy|placeholder|change_?me|your[_-]|redacted|xxxx"
)
_MIN_DISTINCT_CHARACTERS = 5


@dataclass(frozen=True)
class OwnershipConfig:
    """The owner and repository columns, and the thresholds for classifying a value as an example.

    By default, each document is a repository owned by its source. Null owners count as one owner.
    """

    owner: str = "source"
    repository: str = "doc_id"
    example_owners: int = 3
    example_repositories: int = 5


def scan_secrets(
    docs_df: DataFrame, ownership: OwnershipConfig = OwnershipConfig()
) -> DataFrame:
    """Return each row's ``doc_id`` and ``secrets``, sorted by start, then by ``DETECTORS`` order.

    Each secret has a ``kind``, the ``start`` and exclusive ``end`` of its value in code points, a
    ``match_start`` that includes any prefix (such as ``token=``), the value's SHA-256 as
    ``fingerprint``, ``n_repositories``, ``n_owners`` and a ``verdict``:

    - ``example``: found in many repositories across many owners;
    - ``placeholder``: contains a placeholder keyword or too few distinct characters;
    - ``shared``: found under a few owners;
    - ``live``: found under only one owner.

    Matches of the same kind never overlap, but matches of different kinds may. Texts are scanned in
    full, and null or empty texts have no secrets. Duplicate rows and rows with null ids each
    produce an output row, and duplicates do not affect the counts. Empty input gives empty output.
    """
    findings_df = _classify_candidates(
        _filter_candidate_docs(docs_df, ownership), ownership
    )
    offset_fields = ("start", "end", "match_start")
    fields = (
        "kind",
        *offset_fields,
        "fingerprint",
        "n_repositories",
        "n_owners",
        "verdict",
    )
    sortable_secret = struct("start", "detector", struct(*fields).alias("secret"))
    secrets_df = findings_df.groupBy("key").agg(
        sort_array(collect_list(sortable_secret)).secret.alias("found")
    )
    return (
        docs_df.select("doc_id", _row_key())
        .join(secrets_df, "key", "left")
        .select("doc_id", coalesce("found", array()).alias("secrets"))
    )


def redact_secrets(
    docs_df: DataFrame,
    ownership: OwnershipConfig = OwnershipConfig(),
    mask: str = "[REDACTED]",
) -> DataFrame:
    """Return all rows, replacing every secret except widely copied examples with ``mask``.

    Overlapping secrets are merged into one mask. If an ``n_chars`` column exists, it is recomputed
    for redacted rows; other columns are unchanged. Only texts containing a candidate are shuffled.
    Placeholders are redacted only when matched by a ``certain`` detector.
    """
    candidate_docs_df = _filter_candidate_docs(
        docs_df, ownership, struct("*").alias("row")
    )
    ranges_df = materialize_to_parquet(
        _redaction_ranges(
            _classify_candidates(candidate_docs_df, ownership).where(
                col("verdict") != "example"
            )
        )
    )

    # Slice by byte offset, since locating a code point requires scanning the text.
    text_bytes = col("raw")
    segments = transform(
        "gaps", lambda gap: text_bytes.substr(gap.skip + 1, gap.length).cast("string")
    )
    tail = text_bytes.substr(col("last_end") + 1, length(text_bytes)).cast("string")
    redacted_text = array_join(array_append(segments, tail), mask)
    redacted_row = col("row").withField("text", redacted_text)
    if "n_chars" in docs_df.columns:
        redacted_row = redacted_row.withField(
            "n_chars", length(redacted_text).cast(docs_df.schema["n_chars"].dataType)
        )
    redacted_df = (
        candidate_docs_df.select("key", "row", col("text").cast("binary").alias("raw"))
        .join(with_hash_join_hint(ranges_df), "key", "left")
        .select(
            when(col("gaps").isNull(), col("row")).otherwise(redacted_row).alias("row")
        )
    )
    return docs_df.where(~_has_candidate()).union(redacted_df.select("row.*"))


def _has_candidate() -> Column:
    text = col("text")
    return text.isNotNull() & reduce(
        or_, (detector.occurs_in(text) for detector in DETECTORS)
    )


def _row_key() -> Column:
    """Build a join key that is equal for duplicate rows and non-null even if ``doc_id`` is null."""
    return struct(col("doc_id").alias("id"), xxhash64("text").alias("hash")).alias(
        "key"
    )


def _filter_candidate_docs(
    docs_df: DataFrame, ownership: OwnershipConfig, *extra_cols: Column
) -> DataFrame:
    """Materialize the small subset of documents containing a candidate, for use by later stages."""
    return materialize_to_parquet(
        docs_df.where(_has_candidate()).select(
            _row_key(),
            make_valid_utf8("text").alias("text"),
            col(ownership.owner).cast("string").alias("owner"),
            col(ownership.repository).cast("string").alias("repository"),
            *extra_cols,
        )
    )


def _extract_candidates(candidate_docs_df: DataFrame) -> DataFrame:
    """Return one row per match, with end offsets from a running sum of gap and match lengths."""

    def extract_matches(detector_index: int, detector: SecretDetector) -> Column:
        pattern = lit(detector.pattern)
        segments = arrays_zip(
            split("text", pattern).alias("gap"),
            regexp_extract_all("text", pattern, 0).alias("whole"),
            regexp_extract_all("text", pattern, 1).alias("value"),
        )
        return transform(
            F.filter(segments, lambda segment: segment.whole.isNotNull()),
            lambda segment, index: struct(
                lit(detector_index).alias("detector"),
                index.alias("index"),
                (length(segment.gap) + length(segment.whole)).alias("chars"),
                (octet_length(segment.gap) + octet_length(segment.whole)).alias(
                    "bytes"
                ),
                length(segment.whole).alias("matched"),
                segment.value.alias("value"),
            ),
        )

    doc_cols = ("key", "owner", "repository")
    matches = concat(
        *(extract_matches(i, detector) for i, detector in enumerate(DETECTORS))
    )
    running_window = Window.partitionBy(*doc_cols, "detector").orderBy("index")
    end, byte_end = (
        F.sum(unit).over(running_window).cast("int") for unit in ("chars", "bytes")
    )
    n_distinct_chars = size(array_distinct(split("value", "")))
    return (
        candidate_docs_df.select(*doc_cols, inline(matches))
        .repartition("key")
        .distinct()
        .withColumns({"end": end, "byte_end": byte_end})
        .where(length("value") >= MIN_SECRET_LENGTH)
        .withColumns(
            {
                "start": col("end") - length("value"),
                "match_start": col("end") - col("matched"),
                "byte_start": col("byte_end") - octet_length("value"),
                "fingerprint": sha2("value", 256),
                "stand_in": col("value").rlike(_PLACEHOLDER_PATTERN)
                | (n_distinct_chars < _MIN_DISTINCT_CHARACTERS),
            }
        )
        .drop("index", "chars", "bytes", "matched", "value")
    )


def _classify_candidates(
    candidate_docs_df: DataFrame, ownership: OwnershipConfig
) -> DataFrame:
    """Return reportable candidates with corpus-wide repository and owner counts and a verdict."""
    candidates_df = materialize_to_parquet(_extract_candidates(candidate_docs_df))
    counts_df = materialize_to_parquet(
        candidates_df.select("fingerprint", "owner", "repository")
        .distinct()
        .groupBy("fingerprint", "owner")
        .count()
        .groupBy("fingerprint")
        .agg(F.sum("count").alias("n_repositories"), count("*").alias("n_owners"))
    )
    is_widespread = (col("n_owners") >= ownership.example_owners) & (
        col("n_repositories") >= ownership.example_repositories
    )
    verdict = (
        when(is_widespread, "example")
        .when(col("stand_in"), "placeholder")
        .when(col("n_owners") > 1, "shared")
        .otherwise("live")
    )
    kind = lit([detector.kind for detector in DETECTORS])[col("detector")]
    is_certain = lit([detector.certain for detector in DETECTORS])[col("detector")]
    return (
        skew_safe_join(
            candidates_df.drop("owner", "repository"),
            counts_df,
            "fingerprint",
            spread_by="key",
        )
        .withColumns({"kind": kind, "verdict": verdict})
        .where(is_certain | col("verdict").isin("live", "shared"))
        .repartition("key")
        .distinct()
    )


def _redaction_ranges(findings_df: DataFrame) -> DataFrame:
    """Return, per text, the byte range to keep before each mask and the end of the last secret."""
    preceding_window = (
        Window.partitionBy("key")
        .orderBy("byte_start", "detector")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    gap_length = col("byte_start") - col("skip")
    gap = when(gap_length >= 0, struct("skip", gap_length.alias("length")))
    return (
        findings_df.withColumn(
            "skip", coalesce(F.max("byte_end").over(preceding_window), lit(0))
        )
        .groupBy("key")
        .agg(
            sort_array(collect_list(gap)).alias("gaps"),
            F.max("byte_end").alias("last_end"),
        )
    )
