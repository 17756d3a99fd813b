"""Text cleaning and tokenizing of event descriptions as column expressions.

Everything here is a native Spark expression (regular expressions and array
functions), so no Python runs per row.
"""

from __future__ import annotations

import json
from html.entities import html5

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Script and style elements with their content, and comments; then any tag: '<',
# optionally '/', '!' or '?', an ASCII letter, up to the next '>'.
HIDDEN_PATTERN = r"(?is)<script\b.*?</script\s*>|<style\b.*?</style\s*>|<!--.*?-->"
TAG_PATTERN = r"<[/!?]?[a-zA-Z][^>]*>"

REFERENCE_PATTERN = r"^&(#[xX][0-9a-fA-F]+;?|#[0-9]+;?|[a-zA-Z][a-zA-Z0-9]*;)"

# Numbers 128 to 159 stand for the characters of Windows-1252, as browsers read them.
WINDOWS_CHARACTERS = {str(n): bytes([n]).decode("cp1252") for n in range(128, 160) if n not in (129, 141, 143, 144, 157)}

# White space as Java's \s defines it.
WHITE_SPACE_CLASS = "[ \\t\\n\\x0B\\f\\r]"

# Regex tokenizer delimiters: a run of white space, or one comma, full stop or double quote.
REGEX_TOKEN_DELIMITERS = WHITE_SPACE_CLASS + '+|[,."]'

# Largest stop-word list accepted; it is inlined into the plan as a hash set.
MAX_STOP_WORDS = 100_000


def _constant_map(values: dict[str, str]) -> Column:
    return F.from_json(F.lit(json.dumps(values)), "map<string,string>")


def _numbered_character(reference: Column) -> Column:
    """The character of ``#65;`` or ``#x41;``; U+FFFD where the number is no character."""
    digits = F.regexp_replace(reference, "^#[xX]?0*|;", "")
    is_hex = reference.rlike("^#[xX]")
    number = F.when(F.length(digits) > 7, 0).otherwise(
        F.coalesce(F.when(is_hex, F.conv(digits, 16, 10)).otherwise(digits).try_cast("bigint"), F.lit(0))
    )
    missing = (number == 0) | (number > 0x10FFFF) | number.between(0xD800, 0xDFFF)
    plain = F.decode(F.unhex(F.lpad(F.hex(number), 8, "0")), "UTF-32")
    windows = F.try_element_at(_constant_map(WINDOWS_CHARACTERS), number.cast("string"))
    return F.when(missing, "\ufffd").when(number.between(128, 159), F.coalesce(windows, plain)).otherwise(plain)


def decode_references(text: Column) -> Column:
    """Decode HTML character references, named or numbered, once; unknown names stay as they are."""

    def decoded(piece: Column) -> Column:
        reference = F.regexp_extract(piece, REFERENCE_PATTERN, 1)
        character = F.when(reference.startswith("#"), _numbered_character(reference)).otherwise(
            F.try_element_at(_constant_map(html5), reference)
        )
        rest = F.substr(piece, F.length(reference) + 2)
        return F.when(reference == "", piece).otherwise(F.coalesce(F.concat(character, rest), piece))

    pieces = F.transform(F.split(text, "(?=&)"), decoded)
    return F.when(F.contains(text, F.lit("&")), F.array_join(pieces, "")).otherwise(text)


def strip_markup(text: Column) -> Column:
    """Remove scripts, styles and comments, then tags (nothing replaces them), then decode references once."""
    return decode_references(F.regexp_replace(F.regexp_replace(text, HIDDEN_PATTERN, ""), TAG_PATTERN, ""))


def letter_tokens(text: Column) -> Column:
    """Lower-case tokens made only of ASCII letters; other characters split words."""
    letters = F.lower(F.regexp_replace(text, "[^a-zA-Z]", " "))
    return F.array_remove(F.split(letters, " +"), "")


def remove_stop_words(tokens: Column, stop_words: list[str], most: int = MAX_STOP_WORDS) -> Column:
    """Drop tokens equal to a stop word, keeping order and repeats.

    The list becomes an ``IN`` over literals, which the optimizer turns into
    a hash-set lookup, so each token costs one probe; ``most`` bounds the list.
    """
    if len(stop_words) > most:
        raise ValueError(f"stop-word list has {len(stop_words)} entries; at most {most} are supported")
    words = sorted(set(stop_words))
    if not words:
        return tokens
    return F.filter(tokens, lambda w: ~w.isin(words))


def clean_description(text: Column, stop_words: list[str]) -> Column:
    """Strip markup, keep ASCII-letter words, lower-case, drop stop words, join with single spaces."""
    return F.array_join(remove_stop_words(letter_tokens(strip_markup(text)), stop_words), " ")


def regex_tokens(text: Column) -> Column:
    """Lower-case and split on runs of white space and on single ',', '.' or '"'; drop empty tokens."""
    return F.array_remove(F.split(F.lower(text), REGEX_TOKEN_DELIMITERS), "")


def whitespace_tokens(text: Column) -> Column:
    """Lower-case and split at every white-space character.

    Empty tokens between consecutive white-space characters and before a
    leading one are kept; empty tokens at the end are dropped.
    """
    trimmed = F.regexp_replace(text, WHITE_SPACE_CLASS + "+\\z", "")
    return F.when(trimmed == "", F.array().cast("array<string>")).otherwise(
        F.split(F.lower(trimmed), WHITE_SPACE_CLASS, -1)
    )


def load_stop_words(table: DataFrame, column: str = "word") -> list[str]:
    """Collect a stop-word table; it is a fixed list, checked against a size bound."""
    bounded = table.select(column).where(F.col(column).isNotNull()).limit(MAX_STOP_WORDS + 1)
    words = [row[0] for row in bounded.collect()]
    if len(words) > MAX_STOP_WORDS:
        raise ValueError(f"stop-word table exceeds {MAX_STOP_WORDS} words")
    return words
