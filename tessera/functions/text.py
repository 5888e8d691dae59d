"""Text column expressions (JVM-side regular expressions and array lambdas).

Java's `\\s`, `\\S` and `\\w` only follow Unicode with the (?U) flag; every
pattern here sets it so whitespace and word characters match Unicode text.
"""

from __future__ import annotations

import string
from collections.abc import Mapping, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# The 32 ASCII punctuation characters.
ASCII_PUNCTUATION = string.punctuation


def joined_text(cols: Sequence[str]) -> Column:
    """Non-null parts joined by one space ('' when all are NULL)."""
    return F.concat_ws(" ", *[F.col(c) for c in cols])


def replace_all_literal(text: Column, pairs: Sequence[tuple[str, str]]) -> Column:
    """Apply literal replacements one after another, every occurrence."""
    for term, repl in pairs:
        text = F.replace(text, F.lit(term), F.lit(repl if repl is not None else ""))
    return text


def standardize(text: Column, emoticons: Sequence[tuple[str, str]]) -> Column:
    """lower-case; drop <...> tags; emoticons to names in order; drop @/# runs;
    drop ASCII punctuation. Spacing is left as it is."""
    t = F.lower(text)
    t = F.regexp_replace(t, "<[^>]*>", "")
    t = replace_all_literal(t, emoticons)
    t = F.regexp_replace(t, r"(?U)[@#]\S*", "")
    return F.translate(t, ASCII_PUNCTUATION, "")


def tokens(text: Column) -> Column:
    """Maximal runs of non-whitespace (Unicode whitespace)."""
    return F.filter(F.split(text, r"(?U)\s+"), lambda t: t != "")


def map_tokens(toks: Column, mapping: Mapping[str, str], lower_key: bool = False) -> Column:
    """Replace tokens found in `mapping`; others stay as they are."""
    if not mapping:
        return toks
    lookup = F.create_map(*[F.lit(x) for kv in mapping.items() for x in kv])
    return F.transform(toks, lambda t: F.coalesce(F.try_element_at(lookup, F.lower(t) if lower_key else t), t))


def drop_tokens(toks: Column, words: Sequence[str]) -> Column:
    """Drop every token in `words` (duplicates of kept tokens are kept)."""
    if not words:
        return toks
    stop = F.array(*[F.lit(w) for w in sorted(set(words))])
    return F.filter(toks, lambda t: ~F.array_contains(stop, t))


def word_terms(text: Column) -> Column:
    """Lower-cased maximal runs of two or more Unicode word characters."""
    return F.regexp_extract_all(F.lower(text), F.lit(r"(?U)\w{2,}"), 0)
