"""Text column functions: labelled-line parsing, tokenizing, token cleaning,
lexicon lookup, stop-word removal and repeatable hash splits.

Everything except the term-hash helper is a built-in Column expression, so
it runs inside whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A token is a maximal run of letters, marks or digits, or any other single
# character that is not white space.
TOKEN_PATTERN = r"[\p{L}\p{M}\p{Nd}]+|[^\s\p{L}\p{M}\p{Nd}]"
# A clean token is two or more characters, all letters or digits.
CLEAN_PATTERN = r"^[\p{L}\p{Nd}]{2,}$"


def parse_label(line: Column, sep: str = "\t") -> Column:
    """Label of a ``label<TAB>text`` line: its first field, trimmed."""
    return F.trim(F.element_at(F.split(line, sep), 1))


def parse_text(line: Column, sep: str = "\t") -> Column:
    """Text of a ``label<TAB>text`` line: the other fields joined by single
    spaces (empty when there are none)."""
    parts = F.split(line, sep)
    return F.array_join(F.slice(parts, 2, F.size(parts) - 1), " ")


def binary_label(label: Column, negative: str = "ham") -> Column:
    """0 when the label is exactly ``negative``, else 1."""
    return F.when(label == F.lit(negative), 0).otherwise(1).cast("int")


def tokenize(text: Column) -> Column:
    """Word and punctuation tokens in text order, case kept."""
    return F.regexp_extract_all(F.coalesce(text, F.lit("")), F.lit(TOKEN_PATTERN), 0)


def clean_tokens(tokens: Column) -> Column:
    """Tokens of two or more characters made only of letters or digits."""
    return F.filter(tokens, lambda t: t.rlike(CLEAN_PATTERN))


def lemmatize(tokens: Column, lexicon: dict[str, str]) -> Column:
    """Replace each token found in ``lexicon`` (whole token, case-sensitive)
    by its lemma; other tokens stay."""
    if not lexicon:
        return tokens
    m = F.create_map(*[F.lit(x) for kv in sorted(lexicon.items()) for x in kv])
    return F.transform(tokens, lambda t: F.coalesce(F.try_element_at(m, t), t))


def remove_stopwords(tokens: Column, words: list[str]) -> Column:
    """Drop the listed words (case-sensitive); repeats of others stay."""
    if not words:
        return tokens
    stop = F.array(*[F.lit(w) for w in sorted(set(words))])
    return F.filter(tokens, lambda t: ~F.array_contains(stop, t))


def md5_bucket(key: Column, buckets: int = 100) -> Column:
    """``(first 8 hex digits of md5(key) as an integer) mod buckets``: a
    repeatable hash that other engines can reproduce."""
    h = F.conv(F.substring(F.md5(key.cast("string")), 1, 8), 16, 10).cast("bigint")
    return F.pmod(h, F.lit(buckets))


def holdout_split(key: Column, seed: int = 42, test_percent: int = 20) -> Column:
    """``'test'`` when ``md5_bucket(seed || ':' || key) < test_percent``, else ``'train'``."""
    b = md5_bucket(F.concat(F.lit(f"{seed}:"), key.cast("string")))
    return F.when(b < test_percent, F.lit("test")).otherwise(F.lit("train"))
