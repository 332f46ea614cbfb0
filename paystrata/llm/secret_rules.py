"""Regex rules for secret detection."""

import hashlib
import math
import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import astuple, dataclass
from functools import cached_property


def _entropy(text: str) -> float:
    return -sum(
        count / len(text) * math.log2(count / len(text))
        for count in Counter(text).values()
    )


@dataclass(frozen=True)
class Rule:
    """A rule that finds leftmost non-overlapping matches of ``pattern``, which must be valid in Python and RE2.

    The ``value_group`` of a match needs at least ``min_length`` characters and ``min_entropy`` bits per character.
    """

    kind: str
    pattern: str
    value_group: int = 0
    min_length: int = 0
    min_entropy: float = 0.0

    @cached_property
    def version(self) -> str:
        """Fingerprint of the rule definition, so editing a rule triggers a rescan of every blob with that rule."""
        return f"{self.kind}@{hashlib.sha256(repr(astuple(self)).encode()).hexdigest()[:12]}"

    def spans(self, text: str) -> Iterator[tuple[int, int]]:
        """Yield the start and exclusive end offsets of each full match, in code points."""
        for match in re.finditer(self.pattern, text, re.ASCII):
            value = match[self.value_group]
            if len(value) >= self.min_length and (
                not self.min_entropy or _entropy(value) >= self.min_entropy
            ):
                yield match.span()


BASE_RULES = (
    Rule(
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        value_group=2,
        min_length=6,
    ),
    Rule("access", r"AKIA[A-Z0-9]{16,}"),
    Rule("hex", r"[0-9a-f]{24,}"),
)

# The published formats of widely used credentials.
FORMAT_RULES = (
    Rule(
        "private_key",
        r"-----BEGIN [A-Z ]{0,20}PRIVATE KEY-----[A-Za-z0-9+/=\s]*(?:-----END [A-Z ]{0,32}-----)?",
    ),
    Rule(
        "web_token",
        r"\beyJ[A-Za-z0-9_-]{8,1000}\.eyJ[A-Za-z0-9_-]{8,}\.[A-Za-z0-9_-]{16,}",
    ),
    Rule("url_password", r"://[^\s:/@]+:([^\s:/@]+)@", value_group=1, min_length=6),
    Rule(
        "bearer", r"\bBearer ([A-Za-z0-9._~+/-]{20,}=*)", value_group=1, min_entropy=3.5
    ),
    Rule(
        "github_token", r"\b(?:gh[pousr]_[A-Za-z0-9]{36,}|github_pat_[A-Za-z0-9_]{40,})"
    ),
    Rule("slack_token", r"\bxox[abprs]-[A-Za-z0-9-]{20,}", min_entropy=3.0),
    Rule("google_key", r"\bAIza[A-Za-z0-9_-]{35}"),
    Rule("stripe_key", r"\b[rs]k_live_[A-Za-z0-9]{24,}"),
)

RULES = BASE_RULES + FORMAT_RULES
