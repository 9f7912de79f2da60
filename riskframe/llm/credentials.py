"""Built-in credential detection patterns and published token formats that require no training."""

from __future__ import annotations

import random
import re
import string
from collections.abc import Iterator

from pyspark.sql import DataFrame, SparkSession

from riskframe.runtime import create_local_dataframe, register_pickle_by_value

register_pickle_by_value(__name__)

MIN_TOKEN_LENGTH, MIN_ASSIGNED_LENGTH = 16, 6

# Match values assigned to sensitive names, AWS access keys and long hex strings. Group 1 captures the credential.
BASE_PATTERNS = {
    "assign": re.compile(
        rb"""(?i)(?:password|passwd|secret|token|api_?key)["']? *+[:=] *+["']?([a-z0-9+/_.=-]+)"""
    ),
    "access": re.compile(rb"(AKIA[A-Z0-9]{16,})"),
    "hex": re.compile(rb"([0-9a-f]{24,})"),
}

_TOKEN_CHAR_RUN = re.compile(rb"[A-Za-z0-9+/_.=-]{%d,}" % MIN_TOKEN_LENGTH)
# Within a run of token characters, a token can be the whole run, dot-separated words, a single word or Base64.
_TOKEN_PATTERNS = tuple(
    map(
        re.compile,
        (
            rb"[^.]++(?:\.++[^.]++)*+",
            rb"[\w-]++(?:\.[\w-]++)*+",
            rb"[\w-]++",
            rb"[A-Za-z0-9+/]++={0,2}",
        ),
    )
)

_ALPHANUMERIC = string.ascii_letters + string.digits
_URL_SAFE = _ALPHANUMERIC + "-_"

# Token formats published by their issuers. Each part is a literal or an (alphabet, min length, max length) tuple.
PUBLISHED_FORMATS = {
    "aws_session_key": ("ASIA", (string.ascii_uppercase + "234567", 16, 16)),
    "github_token": ("gh", ("pousr", 1, 1), "_", (_ALPHANUMERIC, 36, 36)),
    "gitlab_token": ("glpat-", (_URL_SAFE, 20, 20)),
    "google_api_key": ("AIza", (_URL_SAFE, 35, 35)),
    "json_web_token": (
        "eyJ",
        (_URL_SAFE, 17, 80),
        ".eyJ",
        (_URL_SAFE, 16, 200),
        ".",
        (_URL_SAFE, 43, 86),
    ),
    "npm_token": ("npm_", (_ALPHANUMERIC, 36, 36)),
    "slack_token": (
        "xoxb-",
        (string.digits, 10, 13),
        "-",
        (string.digits, 10, 13),
        "-",
        (_ALPHANUMERIC, 24, 24),
    ),
    "stripe_key": (("sr", 1, 1), "k_live_", (_ALPHANUMERIC, 24, 34)),
}


def base_matches(text: bytes) -> list[tuple[str, re.Match]]:
    """Return ``(kind, match)`` for each base pattern's leftmost non-overlapping matches, skipping short values."""
    matches = (
        (kind, match)
        for kind, pattern in BASE_PATTERNS.items()
        for match in pattern.finditer(text)
    )
    return [
        (kind, match) for kind, match in matches if len(match[1]) >= MIN_ASSIGNED_LENGTH
    ]


def candidate_spans(text: bytes) -> Iterator[tuple[int, int]]:
    """Yield the ``(start, end)`` span of each candidate credential, ordered by start, then longest first."""
    for run in _TOKEN_CHAR_RUN.finditer(text):
        spans = {
            token.span()
            for pattern in _TOKEN_PATTERNS
            for token in pattern.finditer(text, *run.span())
        }
        candidates = (
            (start, end) for start, end in spans if end - start >= MIN_TOKEN_LENGTH
        )
        yield from sorted(candidates, key=lambda span: (span[0], -span[1]))


def generate_synthetic_credentials(kind: str, count: int, seed: int = 0) -> list[str]:
    """Generate random tokens in one of the ``PUBLISHED_FORMATS``. They are not real credentials."""
    rng = random.Random(f"{kind}:{seed}")

    def generate_part(part: str | tuple[str, int, int]) -> str:
        return (
            part
            if isinstance(part, str)
            else "".join(rng.choices(part[0], k=rng.randint(*part[1:])))
        )

    return ["".join(map(generate_part, PUBLISHED_FORMATS[kind])) for _ in range(count)]


def build_synthetic_credentials_table(
    spark: SparkSession, per_format: int = 500
) -> DataFrame:
    """Build labelled ``(kind, value)`` examples of every published format to bootstrap a scanner."""
    rows = [
        (kind, value)
        for kind in PUBLISHED_FORMATS
        for value in generate_synthetic_credentials(kind, per_format)
    ]
    return create_local_dataframe(spark, rows, "kind string, value string")
