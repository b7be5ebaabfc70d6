"""Detect and redact credentials using regex patterns and the names that literals are assigned to."""

import re
from collections import Counter
from functools import partial
from math import log2

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, when
from pyspark.sql.pandas.types import from_arrow_type

from stopclock.llm.assignments import Value, parse_assignments
from stopclock.llm.frames import (
    restore_passthrough_columns,
    alias_passthrough_columns,
    text_udf,
)

# Patterns that identify a secret in any context, as (regex, capture group of the secret, minimum secret length).
PATTERNS = {
    "assign": (
        r"""(?ai)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        2,
        6,
    ),
    "access": (r"AKIA[A-Z0-9]{16,}", 0, 20),
    "hex": (r"[0-9a-f]{24,}", 0, 24),
}
# A "literal" is assigned directly to a sensitive name; a "constant" is propagated to it through other variables.
SECRET_KINDS = (*PATTERNS, "literal", "constant")

# Confidence that a name holds a secret. Patterns are matched against its words, lower-cased and joined by "_".
SENSITIVE_NAME_WEIGHTS = {
    r"pass(word|wd|phrase)|secret|(api|access|private|signing|encryption|license)_?key": 1.0,
    r"token(_|$)|credentials?|(^|_)(pwd|pass)(_|$)": 0.9,
    r"(^|_)(auth|authorization|bearer)(_|$)": 0.7,
    r"(^|_)(key|salt)(_|$)": 0.55,
}
# A name ending in one of these words holds metadata about a secret rather than the secret itself.
METADATA_WORDS = "count dir env field file header hint id label length name path policy prompt type uri url".split()
PLACEHOLDER_PATTERN = r"(?i)[\[<{$%].*[\]>}%]|(.)\1*|.*(change_?me|example|placeholder|redacted|your[_ -]).*|undefined|required"

# Texts that do not match this pattern cannot contain any kind of secret, so they are never sent to the Python UDF.
_PREFILTER_PATTERN = r"[:=>]|AKIA|#define|ENV|ARG|setenv|[0-9a-f]{24}"
_SECRET_TYPE = pa.struct(
    {
        "kind": pa.string(),
        "start": pa.int64(),
        "end": pa.int64(),
        "target": pa.string(),
        "score": pa.float64(),
        "match_start": pa.int64(),
    }
)
_SCAN_RESULT_TYPE = pa.struct({"secrets": pa.list_(_SECRET_TYPE), "text": pa.string()})


def scan_secrets(
    docs: DataFrame, min_score: float = 0.5, mask: str = "[SECRET]"
) -> DataFrame:
    """Add the detected `secrets` and a `redacted_text` in which `mask` replaces each contiguous run of secrets.

    Each secret has a `kind`, a `start` and an `end` (zero-based code point offsets, end exclusive), a `score`, and the
    `target` name if the lexer found it. Secrets are sorted by start, then in `SECRET_KINDS` order; different kinds may
    overlap. `PATTERNS` matches are always reported, while assigned values must score at least `min_score`.
    Null and empty texts have no secrets and are returned unchanged.

    `match_start` is the offset of the full match. For "assign" it points to the name, which is not masked; for other
    kinds it equals `start`.
    """
    scan_udf = text_udf(
        partial(_scan_texts, min_score=min_score, mask=mask),
        from_arrow_type(_SCAN_RESULT_TYPE),
    )
    scanned_df = alias_passthrough_columns(docs, "text").withColumn(
        "scan", scan_udf(when(col("text").rlike(_PREFILTER_PATTERN), col("text")))
    )
    return restore_passthrough_columns(
        scanned_df,
        docs,
        {"secrets": "scan.secrets", "redacted_text": "coalesce(scan.text, text)"},
    )


def score_name(name: str) -> float:
    words = [word.lower() for word in re.findall(r"[A-Z]+(?![a-z])|[A-Z]?[a-z]+", name)]
    if not words or words[-1] in METADATA_WORDS:
        return 0.0
    return max(
        (
            weight
            for pattern, weight in SENSITIVE_NAME_WEIGHTS.items()
            if re.search(pattern, "_".join(words))
        ),
        default=0.0,
    )


def score_value(value: Value) -> float:
    """Score how likely a value is to be a secret: higher if quoted or high-entropy, lower for prose and identifiers."""
    text = value.text
    if len(text) < 6 or re.fullmatch(PLACEHOLDER_PATTERN, text):
        return 0.0
    entropy_bits = sum(
        count * log2(len(text) / count) for count in Counter(text).values()
    )
    is_prose_or_identifier = (
        text.count(" ") > 1
        or not value.quoted
        and re.fullmatch(r"(?:[^\W\d]|[.!-])+", text)
    )
    return (0.35 + 0.2 * value.quoted + 0.45 * min(entropy_bits / 64, 1)) * (
        0.45 if is_prose_or_identifier else 1
    )


def _find_secrets(text: str, min_score: float) -> list[dict]:
    match_starts = {
        (*match.span(group), kind): match.start()
        for kind, (pattern, group, min_length) in PATTERNS.items()
        for match in re.finditer(pattern, text)
        if len(match[group]) >= min_length
    }
    findings = dict.fromkeys(match_starts, (1.0, None))
    for name, value in parse_assignments(text):
        if (weight := score_name(name)) and (
            score := weight * score_value(value)
        ) >= min_score:
            spans = [(*span, "literal") for span in value.literals]
            spans += [
                (*span, "constant")
                for span in value.inherited
                if (*span, "literal") not in findings
            ]
            findings |= {
                span: max((score, name), findings.get(span, (0.0, "")))
                for span in spans
            }
    secrets = [
        {"kind": kind, "start": start, "end": end, "target": target, "score": score}
        | {"match_start": match_starts.get((start, end, kind), start)}
        for (start, end, kind), (score, target) in findings.items()
    ]
    return sorted(
        secrets,
        key=lambda secret: (
            secret["start"],
            SECRET_KINDS.index(secret["kind"]),
            secret["end"],
        ),
    )


def _redact(text: str, secrets: list[dict], mask: str) -> str:
    parts, end = [], 0
    for secret in secrets:
        if not parts or secret["start"] > end:
            parts += [text[end : secret["start"]], mask]
        end = max(end, secret["end"])
    return "".join([*parts, text[end:]])


def _scan_texts(texts: pa.Array, min_score: float, mask: str) -> pa.StructArray:
    results = []
    for text in texts.to_pylist():
        secrets = _find_secrets(text, min_score) if text else []
        results.append(
            {
                "secrets": secrets,
                "text": _redact(text, secrets, mask) if secrets else None,
            }
        )
    return pa.array(results, _SCAN_RESULT_TYPE)
