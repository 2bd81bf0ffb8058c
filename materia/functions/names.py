"""Normalised keys for matching spelling variants of a name."""

import re
import unicodedata
from functools import cache

from pyspark.sql import Column
from pyspark.sql import functions as F

from materia.functions import expression
from materia.functions.text import non_empty

# Matches an ASCII alphanumeric run, or one character from a script that can decompose into one.
_NAME_TOKEN_PATTERN = r"[A-Za-z0-9]+|(?!\p{ASCII})[\p{IsLatin}\p{IsCommon}\p{Cn}]"
_LAST_FOLDING_CODE_POINT = 0x1FFFF


@cache
def _build_ascii_fold_map() -> str:
    """Map non-ASCII characters to the a-z and 0-9 in their NFKD form, as 'char:folded,...'."""
    characters = filter(
        unicodedata.decomposition, map(chr, range(0x80, _LAST_FOLDING_CODE_POINT))
    )
    fold_map = {
        character: re.sub(
            "[^a-z0-9]", "", unicodedata.normalize("NFKD", character).lower()
        )
        for character in characters
    }
    return ",".join(
        f"{character}:{folded}" for character, folded in fold_map.items() if folded
    )


@expression
def normalise(name: Column) -> Column:
    """Normalise a name to lowercase NFKD form, keeping only a-z and 0-9.

    Spark has no Unicode normalisation. Since only ASCII is kept, a constant lookup map of
    character decompositions gives the same result without leaving the JVM.
    """
    fold_map = F.str_to_map(F.lit(_build_ascii_fold_map()))

    def fold_to_ascii(token: Column) -> Column:
        return F.when(F.ascii(token) < 128, F.lower(token)).otherwise(fold_map[token])

    tokens = F.regexp_extract_all(name, F.lit(_NAME_TOKEN_PATTERN), 0)
    return F.array_join(F.transform(tokens, fold_to_ascii), "")


@expression
def name_key(name: Column) -> Column:
    """Return the normalised name, or null if the result is empty."""
    return non_empty(normalise(name))
