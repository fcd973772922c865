"""Default scoring rules: sale phrases, upsell cues, amount pattern and sentiment lexicons.

The scorers take a :class:`ScoringRules` argument, so a team can tune the patterns
without touching the column logic. Patterns are written in the portable subset shared
by Python and Java regular expressions; ``\\s`` is widened to Unicode white space when
the pattern is compiled for Spark (see :mod:`callspark.functions.text`).
"""

from __future__ import annotations

from dataclasses import dataclass

# Sale phrases, searched in the lower-cased transcript; the leftmost match wins and,
# at equal start, the one listed first.
CONVERSION_PATTERNS: tuple[str, ...] = (
    r"yes.*(?:book|appointment|schedule)",
    r"sign\s+me\s+up",
    r"(?:let's|lets)\s+(?:proceed|move\s+forward)",
    r"i(?:'ll|'d|'m)\s+(?:take|buy|purchase)",
    r"(?:sounds?|that's?)\s+(?:perfect|great|good).*(?:do\s+it|proceed)",
    r"i'm\s+(?:ready|interested|in)",
    r"count\s+me\s+in",
    r"let's\s+get\s+started",
    r"i\s+want\s+(?:to|it)",
    r"go\s+ahead",
)

# Upsell cues, searched in the lower-cased transcript; the leftmost cue names the product.
UPSELL_PATTERNS: tuple[str, ...] = (
    r"(?:premium|deluxe|pro)\s+(?:package|version|tier|plan)",
    r"(?:extended|additional)\s+(?:warranty|coverage|protection)",
    r"(?:upgrade|add|include)\s+(?:to|the)",
    r"(?:extra|additional)\s+(?:features?|services?)",
    r"(?:express|priority)\s+(?:delivery|shipping|service)",
    r"(?:maintenance|support)\s+(?:plan|package)",
    r"insurance\s+(?:package|coverage)",
    r"installation\s+service",
)

# A money amount: digits, optional comma thousands groups, optional two-digit cents.
AMOUNT_PATTERN = r"[0-9]+(?:,[0-9]{3})*(?:\.[0-9]{2})?"

# Characters of the amount search window on each side of the upsell cue.
UPSELL_CONTEXT_CHARS = 100

# Positive sentiment words.
POSITIVE_WORDS: tuple[str, ...] = (
    "amazing", "awesome", "best", "brilliant", "delighted", "excellent", "fantastic",
    "great", "happy", "helpful", "impressive", "love", "outstanding", "perfect",
    "pleased", "professional", "recommend", "satisfied", "superb", "wonderful",
)

# Negative sentiment words.
NEGATIVE_WORDS: tuple[str, ...] = (
    "angry", "awful", "bad", "disappointed", "disgusted", "frustrated", "horrible",
    "incompetent", "pathetic", "poor", "ridiculous", "rude", "terrible", "unacceptable",
    "unprofessional", "unsatisfied", "upset", "useless", "waste", "worst",
)

# Negators that flip the polarity of a lexicon word within the next two tokens.
# Contracted forms (don't, can't, ...) are none, because tokens split at the apostrophe.
NEGATION_WORDS: tuple[str, ...] = ("not", "no", "never", "neither", "nor", "cannot")

# A token is a maximal run of Unicode letters, digits and underscores.
TOKEN_PATTERN = r"[\p{L}\p{N}_]+"

# Label thresholds on (positive - negative) / (positive + negative).
POSITIVE_THRESHOLD = 0.2
NEGATIVE_THRESHOLD = -0.2

# Lexicon hits at which sentiment confidence reaches 1.0.
FULL_CONFIDENCE_HITS = 20

# Amounts at or above this do not fit the stored DECIMAL(10,2) column.
AMOUNT_LIMIT = 100_000_000


@dataclass(frozen=True)
class ScoringRules:
    """Patterns and lexicons used by the per-call scorers."""

    conversion_patterns: tuple[str, ...] = CONVERSION_PATTERNS
    upsell_patterns: tuple[str, ...] = UPSELL_PATTERNS
    amount_pattern: str = AMOUNT_PATTERN
    upsell_context_chars: int = UPSELL_CONTEXT_CHARS
    positive_words: tuple[str, ...] = POSITIVE_WORDS
    negative_words: tuple[str, ...] = NEGATIVE_WORDS
    negation_words: tuple[str, ...] = NEGATION_WORDS
    token_pattern: str = TOKEN_PATTERN
    negation_window: int = 2
    positive_threshold: float = POSITIVE_THRESHOLD
    negative_threshold: float = NEGATIVE_THRESHOLD
    full_confidence_hits: int = FULL_CONFIDENCE_HITS
    normalize_quotes: bool = False


DEFAULT_RULES = ScoringRules()
