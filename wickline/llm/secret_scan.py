"""Detect credentials and distinguish live secrets from widely copied examples.

Regexes extract candidates, which are classified using corpus-wide counts: a value shared by many owners and
repositories is treated as a documentation example, while a high-entropy value with few owners is likely to be live.
Values are compared by SHA-256 hash and never stored. Only built-in DataFrame functions are used.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    array_position,
    arrays_zip,
    avg,
    ceil,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat,
    concat_ws,
    count,
    desc,
    inline,
    lit,
    log2,
    make_valid_utf8,
    octet_length,
    regexp_extract_all,
    replace,
    sha2,
    size,
    sort_array,
    split,
    struct,
    substr,
    transform,
    when,
)

from wickline.llm.corpus import DOC_KEY_COLUMN, document_key, get_unique_column_name
from wickline.operators.lookups import broadcast_if_small, prepare_lookup_table
from wickline.sources.scratch import materialize

# Always reported: assignments to credential-like names, cloud access keys and long hex strings.
BASE_PATTERNS = {
    "assign": r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
    "access": r"AKIA[A-Z0-9]{16,}",
    "hex": r"[0-9a-f]{24,}",
}
# Additional candidates, captured in group 1: long tokens containing a digit, and values in URLs, key assignments,
# bearer headers or PEM blocks. Many are false positives, so they are reported only when classified as live.
SUSPECT_PATTERNS = {
    "opaque": r"(?<![\w+-])(?=[\w+-]{20})([A-Za-z_+-]*+[0-9][\w+-]*+)",
    "url": r"://[\w.%+-]*+:([!-~&&[^/@]]++)(?=@)",
    "named_key": r"""(?i)(?:secret|private|access)[_-]?key["']?\x20*[:=]\x20*["']?([\w+/.=-]++)""",
    "bearer": r"Bearer\x20++([\w+/.~=-]{15,}[\w=-])",
    "private_key": (
        r"-----BEGIN [A-Z ]{0,20}PRIVATE KEY-----(?:\s|\\n){0,80}+"
        r"([A-Za-z0-9+/]{20}[\s\\A-Za-z0-9+/=]*(?<!\\)[A-Za-z0-9+/=])"
    ),
}
# Placeholders used in documentation and templates. Longer values, such as keys, may contain one by chance.
PLACEHOLDER_PATTERN = (
    r"(?i)example|sample|dummy|placeholder|changeme|your[_-]|xxxx|12345678"
)
MAX_PLACEHOLDER_LENGTH = 128
SPAN_KINDS = (*BASE_PATTERNS, "live")
MIN_ASSIGNED_LENGTH = 6
SECRET_MARK = "[SECRET]"
EXAMPLE_MARK = "[EXAMPLE]"

_VALUE_GROUPS = {"assign": 2} | dict.fromkeys(SUSPECT_PATTERNS, 1)


@dataclass(frozen=True)
class OwnershipRule:
    """Owner and repository column names, and the thresholds for classifying a value as an example or live.

    An example occurs under at least `example_owners` owners and in at least `example_repositories` repositories. Any
    other value is live if it has at least `live_length` characters and `live_entropy` bits of entropy per character,
    and is not a placeholder.
    """

    owner: str = "source"
    repository: str = "doc_id"
    example_owners: int = 3
    example_repositories: int = 5
    live_length: int = 8
    live_entropy: float = 2.8


def _valid_utf8_text() -> Column:
    return make_valid_utf8(coalesce("text", lit("")))


def _extract_matches(kind: str, pattern: str) -> Column:
    """Extract matches in order, each with its value and its end offset relative to the end of the previous match."""

    def build_match_struct(match: Column, index: Column) -> Column:
        consumed_text = concat(match["gap"], match["match"])
        return struct(
            lit(kind).alias("kind"),
            index.alias("number"),
            match["value"].alias("value"),
            F.length(match["match"]).alias("match_length"),
            F.length(consumed_text).alias("characters"),
            octet_length(consumed_text).alias("bytes"),
        )

    matches = arrays_zip(
        split(_valid_utf8_text(), pattern).alias("gap"),
        regexp_extract_all(_valid_utf8_text(), lit(pattern), 0).alias("match"),
        regexp_extract_all(
            _valid_utf8_text(), lit(pattern), _VALUE_GROUPS.get(kind, 0)
        ).alias("value"),
    )
    return when(
        _valid_utf8_text().rlike(pattern), transform(matches, build_match_struct)
    ).otherwise(array())


def _entropy(value: Column) -> Column:
    """Compute Shannon entropy in bits per character."""
    characters = array_distinct(split(value, ""))
    probabilities = transform(
        characters,
        lambda character: 1 - F.length(replace(value, character)) / F.length(value),
    )
    return aggregate(probabilities, lit(0.0), lambda acc, p: acc - p * log2(p))


def _find_candidates(docs: DataFrame, rule: OwnershipRule) -> DataFrame:
    """Return one row per match, owner and repository. The value and its match always have the same end offset."""
    patterns = BASE_PATTERNS | SUSPECT_PATTERNS
    matches = docs.select(
        document_key(),
        col(rule.owner).alias("owner"),
        col(rule.repository).alias("repository"),
        inline(
            concat(
                *(_extract_matches(kind, pattern) for kind, pattern in patterns.items())
            )
        ),
    )
    kind, value = col("kind"), col("value")
    match_window = Window.partitionBy(
        DOC_KEY_COLUMN, "owner", "repository", "kind"
    ).orderBy("number")
    matches_with_offsets = (
        matches.dropna(subset="value")
        .distinct()
        .withColumns(
            {
                "end": F.sum("characters").over(match_window),
                "end_byte": F.sum("bytes").over(match_window),
            }
        )
        .where((kind != "assign") | (F.length(value) >= MIN_ASSIGNED_LENGTH))
        .where((kind != "opaque") | (value.rlike("[a-z]") & value.rlike("[A-Z]")))
    )
    looks_live = (
        (F.length(value) >= rule.live_length)
        & value.rlike("[0-9]|[a-z][A-Z]|^AKIA")
        & value.rlike("[A-Za-z]")
        & (
            (F.length(value) > MAX_PLACEHOLDER_LENGTH)
            | ~value.rlike(PLACEHOLDER_PATTERN)
        )
        & (_entropy(value) >= rule.live_entropy)
    )
    return matches_with_offsets.select(
        DOC_KEY_COLUMN,
        "owner",
        "repository",
        "kind",
        (col("end") - col("match_length")).alias("start"),
        (col("end") - F.length(value)).alias("value_start"),
        "end",
        "end_byte",
        sha2(value, 256).alias("value_sha256"),
        looks_live.alias("looks_live"),
    )


def find_secrets(docs: DataFrame, rule: OwnershipRule = OwnershipRule()) -> DataFrame:
    """Return one row per finding: all `BASE_PATTERNS` matches, plus `SUSPECT_PATTERNS` matches classified as live.

    Matches are leftmost and non-overlapping within a kind. Each row has the document key, `doc_id` and `kind`;
    `start`, `value_start` and the exclusive `end` in code points, and `end_byte`; the value's `value_sha256` and
    corpus-wide `n_owners` and `n_repositories`; and a `verdict` of `example`, `live` or `weak`.

    Null and empty texts have no findings. A null owner or repository counts as one distinct value. Rows with the same
    id and text are treated as one document, even if the id is null.
    """
    candidates = materialize(_find_candidates(docs, rule))
    value_counts = prepare_lookup_table(
        candidates.select("value_sha256", "owner", "repository")
        .distinct()
        .groupBy("value_sha256", "owner")
        .count()
        .groupBy("value_sha256")
        .agg(count("*").alias("n_owners"), F.sum("count").alias("n_repositories")),
        row_weight=4,
    )
    is_example = (col("n_owners") >= rule.example_owners) & (
        col("n_repositories") >= rule.example_repositories
    )
    verdict = (
        when(is_example, "example").when(col("looks_live"), "live").otherwise("weak")
    )
    span_cols = ["kind", "start", "value_start", "end", "end_byte"]
    return (
        candidates.join(value_counts, "value_sha256")
        .select(
            DOC_KEY_COLUMN,
            f"{DOC_KEY_COLUMN}.doc_id",
            *span_cols,
            *value_counts.columns,
            verdict.alias("verdict"),
        )
        .where(col("kind").isin(*BASE_PATTERNS) | (col("verdict") == "live"))
        .distinct()
    )


def _materialise_with_broadcast_hint(summaries: DataFrame, array_col: str) -> DataFrame:
    """Materialise per-document summaries and add a broadcast hint if they are small, allowing for `array_col` sizes."""
    materialised = materialize(summaries)
    (mean_array_size,) = materialised.agg(ceil(avg(size(array_col)))).first()
    return broadcast_if_small(materialised, row_weight=2 + 2 * (mean_array_size or 0))


def secret_spans(docs: DataFrame, rule: OwnershipRule = OwnershipRule()) -> DataFrame:
    """Return `doc_id`, `spans`, and the distinct value counts `n_live` and `n_examples` for each row of `docs`.

    Spans have a `kind`, `start` and `end`, and are sorted by start, then by `SPAN_KINDS` order. They cover the base
    matches from `find_secrets`, plus live values under the kind `live`. Rows without findings get an empty array.
    """

    def collect_spans(kind: Column, start_col: str, condition: Column) -> Column:
        order = array_position(lit(list(SPAN_KINDS)), kind).alias("order")
        return collect_set(
            when(
                condition,
                struct(col(start_col).alias("start"), order, "end", kind.alias("kind")),
            )
        )

    def count_distinct_values(verdict: str) -> Column:
        return size(
            collect_set(when(col("verdict") == verdict, col("value_sha256")))
        ).cast("bigint")

    base_spans = collect_spans(col("kind"), "start", col("kind").isin(*BASE_PATTERNS))
    live_spans = collect_spans(lit("live"), "value_start", col("verdict") == "live")
    summaries = (
        find_secrets(docs, rule)
        .groupBy(DOC_KEY_COLUMN)
        .agg(
            transform(
                sort_array(concat(base_spans, live_spans)),
                lambda span: span.dropFields("order"),
            ).alias("spans"),
            count_distinct_values("live").alias("n_live"),
            count_distinct_values("example").alias("n_examples"),
        )
    )
    joined = docs.select(document_key()).join(
        _materialise_with_broadcast_hint(summaries, "spans"), DOC_KEY_COLUMN, "left"
    )
    counts = (coalesce(name, lit(0)).alias(name) for name in ("n_live", "n_examples"))
    return joined.select(
        f"{DOC_KEY_COLUMN}.doc_id", coalesce("spans", array()).alias("spans"), *counts
    )


def redact_secrets(
    docs: DataFrame,
    rule: OwnershipRule = OwnershipRule(),
    keep_examples: bool = False,
    length: str | None = None,
) -> DataFrame:
    """Return all rows of `docs`, replacing each value that `find_secrets` reports in `text` with a redaction marker.

    Widely copied examples become `EXAMPLE_MARK`, or are left as is with `keep_examples`; all other values become
    `SECRET_MARK`. Overlapping values share the first value's marker. If `length` names a column, it is updated with
    the new character count. Other columns and rows without findings, including those with null text, are unchanged.
    """
    is_example = col("verdict") == "example"
    findings = find_secrets(docs, rule).where(~(is_example & lit(keep_examples)))
    start_byte = col("end_byte") - (col("end") - col("value_start"))
    doc_window = Window.partitionBy(DOC_KEY_COLUMN).orderBy("value_start", desc("end"))
    gap_start = coalesce(
        F.max("end_byte").over(doc_window.rowsBetween(Window.unboundedPreceding, -1)),
        lit(0),
    )
    marker = when(is_example, EXAMPLE_MARK).otherwise(SECRET_MARK)
    gap = struct(
        gap_start.alias("start"),
        (start_byte - gap_start).alias("length"),
        marker.alias("mark"),
    )

    plan_col = get_unique_column_name(docs, "redaction")
    plans = (
        findings.withColumn("gap", when(start_byte >= gap_start, gap))
        .groupBy(DOC_KEY_COLUMN)
        .agg(
            sort_array(collect_list("gap")).alias("gaps"),
            F.max("end_byte").alias("tail"),
        )
        .select(struct("*").alias(plan_col))
    )
    plan = col(plan_col)

    def apply_redactions(text_bytes: Column) -> Column:
        def build_segment(gap: Column) -> Column:
            return concat(
                substr(text_bytes, gap["start"] + 1, gap["length"]).cast("string"),
                gap["mark"],
            )

        return concat_ws(
            "",
            transform(plan["gaps"], build_segment),
            substr(text_bytes, plan["tail"] + 1).cast("string"),
        )

    # Slice bytes, since slicing characters scans from the start. The one-element array casts the text only once.
    redacted_text = transform(
        array(_valid_utf8_text().cast("binary")), apply_redactions
    )[0]
    joined = docs.join(
        _materialise_with_broadcast_hint(plans, f"{plan_col}.gaps"),
        document_key() == plan[DOC_KEY_COLUMN],
        "left",
    )
    redacted = joined.withColumn(
        "text", when(plan.isNull(), col("text")).otherwise(redacted_text)
    )
    if length:
        redacted = redacted.withColumn(
            length, when(plan.isNull(), col(length)).otherwise(F.length("text"))
        )
    return redacted.drop(plan_col)
