"""Licence detection by sentence matching, using only native Spark expressions and no shuffle.

Based on German, Manabe and Inoue, "A sentence-matching method for automatic license identification of
source code files" (2010). Text is split into sentences, licence-related sentences are normalised and
mapped to identifiers, and ordered rules are matched against the sequence of identifiers.
"""

from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from materia.functions.arrays import occurrences, empty_if_null, bind_once
from materia.functions.json_text import nested_literal
from materia.llm.licence_rules import (
    CATEGORIES,
    CLAUSES,
    GRANTS,
    KEYWORDS,
    RULES,
    LicenceRule,
)
from materia.llm.words import sanitise_text
from materia.operators.cells import evaluate_once

UNKNOWN = "Unknown"

# Sentence-ending punctuation (except in "v. 2"), or a line that is blank or has only comment markers.
_SENTENCE_END_PATTERN = r"""[.!?](?<!\b[vV]\.)["')\]]*\s+|\n[ \t\r*#/;-]*\n"""
_VERSION_PATTERN = r"(?:.{0,100}?(?<![\d.])(\d(?:\.\d)?)\b)?"


def _has_keyword(lowered: Column) -> Column:
    return reduce(or_, map(lowered.contains, KEYWORDS))


def _normalise(lowered: Column) -> Column:
    standardised = F.regexp_replace(
        F.regexp_replace(lowered, "licence", "license"), "©", " copyright "
    )
    return F.trim(
        F.regexp_replace(
            F.regexp_replace(standardised, r"(?<!\d)\.|\.(?!\d)", " "), r"[^\w.]+", " "
        )
    )


def _match_identifiers(sentence: Column) -> Column:
    """Return the identifiers matched in a normalised sentence, such as `Apache@2.0`, in text order."""

    def match_pattern(pattern: str, identifier: Column) -> Column:
        position = F.regexp_instr(sentence, F.lit(pattern))
        return F.when(
            sentence.rlike(pattern),
            F.struct(position.alias("at"), identifier.alias("name")),
        )

    def with_version(name: str, pattern: str) -> Column:
        version = F.regexp_extract(sentence, pattern + _VERSION_PATTERN, 1)
        return F.concat_ws(
            "@", F.lit(name), F.when(version != "", F.rpad(version, 3, ".0"))
        )

    matches = F.array(
        *[
            match_pattern(pattern, with_version(name, pattern))
            for name, pattern in GRANTS.items()
        ],
        *[match_pattern(pattern, F.lit(name)) for name, pattern in CLAUSES.items()],
    )
    return bind_once(
        F.sort_array(F.array_compact(matches))["name"],
        lambda names: F.when(F.array_size(names) > 0, names).otherwise(
            F.array(F.lit(UNKNOWN))
        ),
    )


def sentence_identifiers(text: Column) -> Column:
    """Return the identifiers of all licence-related sentences in order, with `Unknown` if unmatched."""

    def extract_identifiers(lowered: Column) -> Column:
        licence_sentences = F.filter(
            F.split(lowered, _SENTENCE_END_PATTERN), _has_keyword
        )
        identifiers = F.flatten(
            F.transform(F.transform(licence_sentences, _normalise), _match_identifiers)
        )
        return empty_if_null(F.when(_has_keyword(lowered), identifiers))

    return bind_once(F.lower(text), extract_identifiers)


def _pattern(rule: LicenceRule) -> str:
    """Convert a rule to a regex over identifiers that are each enclosed in angle brackets."""
    return "".join(
        rf"(?:<{name.rstrip('?')}(?:@[\d.]+)?>){'?' * name.endswith('?')}"
        for name in rule.sentences.split()
    )


def _apply_rules(identifiers: Column) -> Column:
    """Apply the rules in order and return a (`licence`, `strictness`) struct for each match."""
    rules = nested_literal(
        [
            dict(
                licence=r.licence,
                strictness=CATEGORIES.index(r.category),
                pattern=_pattern(r),
            )
            for r in RULES
        ],
        "array<struct<licence: string, strictness: int, pattern: string>>",
    )

    def make_state(remaining: Column, matches: Column) -> Column:
        return F.struct(remaining.alias("rest"), matches.alias("found"))

    def apply_rule(acc: Column, rule: Column) -> Column:
        def parse_match(match: Column) -> Column:
            version = F.translate(F.regexp_extract(match, r"@[\d.]+", 0), "@", "-")
            licence = F.replace(rule.licence, F.lit("{}"), version)
            return F.struct(
                licence.alias("licence"), rule.strictness.alias("strictness")
            )

        rule_matches = F.transform(
            F.regexp_extract_all(acc.rest, rule.pattern, 0), parse_match
        )
        return make_state(
            F.regexp_replace(acc.rest, rule.pattern, "<>"),
            F.concat(acc.found, rule_matches),
        )

    sequence = F.concat(F.lit("<"), F.array_join(identifiers, "><"), F.lit(">"))
    no_matches = F.array().cast("array<struct<licence: string, strictness: int>>")
    all_matches = F.aggregate(rules, make_state(sequence, no_matches), apply_rule).found
    return F.when(F.array_size(identifiers) > 0, all_matches).otherwise(no_matches)


def scan_licences(docs: DataFrame) -> DataFrame:
    """Detect the licences declared anywhere in each `text`.

    Returns one row per input row, regardless of its id: `doc_id`, the sorted `licenses`, their most
    restrictive `category`, the underlying `sentence_ids`, and `n_unknown`, the number of unrecognised
    licence-related sentences. If no licence matches, the category is `unknown` when there are
    unrecognised sentences or unmatched clauses, and otherwise `none`, as for null or empty text.
    Other columns are ignored.
    """
    df = docs.select("doc_id", sanitise_text().alias("text"))
    df = evaluate_once(df, sentence_ids=sentence_identifiers(F.col("text")))
    df = evaluate_once(df, found=_apply_rules(F.col("sentence_ids")))
    strictness = F.coalesce(
        F.array_max("found.strictness"), F.least(F.size("sentence_ids"), F.lit(1))
    )
    return df.select(
        "doc_id",
        F.array_sort(F.array_distinct("found.licence")).alias("licenses"),
        F.lit(list(CATEGORIES))[strictness].alias("category"),
        "sentence_ids",
        occurrences("sentence_ids", UNKNOWN).cast("bigint").alias("n_unknown"),
    )
