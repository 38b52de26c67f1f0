"""Text expressions: case folding, punctuation removal, tokenizers and list splitting.

Two tokenizers exist because the review analyses use two pipelines:

- ``tokenize_default`` (word counts, token tables): lower case, delete a fixed set of
  punctuation, then split on a small set of separators.
- ``tokenize_spaces`` (top words per category): lower case, split on the space
  character only, so punctuation stays attached to words.

Tabs and line breaks are never separators.  Empty tokens are dropped and a null text
gives a null array, which ``explode`` turns into no rows.
"""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters deleted from review text before default tokenization: . , @ ! ^
DELETED_PUNCTUATION = "[.,@!^]"
# Separators of the default tokenizer: space, double quote, comma, ( ) and *
DEFAULT_SEPARATORS = '[ ",()*]'


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def lowercase(text: Column | str) -> Column:
    """Unicode lower case of the whole text; accents and other marks stay."""
    return F.lower(_col(text))


def strip_punctuation(text: Column | str) -> Column:
    """Delete every ``. , @ ! ^`` so that ``a,b`` becomes ``ab``."""
    return F.regexp_replace(_col(text), DELETED_PUNCTUATION, "")


def non_empty(tokens: Column) -> Column:
    return F.filter(tokens, lambda t: t != F.lit(""))


def tokenize_default(text: Column | str) -> Column:
    """Lower-case, delete punctuation, split on space, quote, comma, parentheses and ``*``."""
    return non_empty(F.split(strip_punctuation(lowercase(text)), DEFAULT_SEPARATORS))


def tokenize_spaces(text: Column | str) -> Column:
    """Lower-case and split on the space character only."""
    return non_empty(F.split(lowercase(text), " "))


def split_list(text: Column | str, sep: str = "|") -> Column:
    """Split a packed list on ``sep``; pieces are trimmed and empty pieces dropped."""
    pieces = F.transform(F.split(_col(text), re.escape(sep)), lambda p: F.trim(p))
    return non_empty(pieces)


def trim_control(text: Column | str) -> Column:
    """Remove leading and trailing characters with code 32 or below (space, tab, CR, ...)."""
    return F.regexp_replace(_col(text), r"^[\x00-\x20]+|[\x00-\x20]+\z", "")
