"""Licence detection by sentence matching (based on German, Manabe and Inoue, 2010).

Text is split into sentences, and those containing a legal keyword are normalised and mapped to the ids of known licence
sentences. The id sequence is then matched against ordered rules. This distinguishes a three-clause BSD licence from a
two-clause one, and reports a reworded clause as unknown instead of silently accepting it.
"""

import operator
from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.llm.licence_rules import CATEGORIES, KEYWORDS, RULES, SENTENCE_PATTERNS

UNKNOWN = "unknown"

# Notices are line-wrapped, so a line break alone is not a sentence boundary, but a line with no words is.
# The full stop in a version such as "v. 2" is not a boundary either.
_SENTENCE_END_PATTERN = r"(?<! v)[.!?]\s|\n[^\p{L}\p{N}\n]*+\n"
_NOT_NEGATED_PATTERN = r"(?<!not |never |n t |no longer |not be )"
# An unmatched sentence is reported as unknown only if it has a strong keyword. Weak ones such as "right" are too noisy.
_STRONG_KEYWORD_PATTERN = r"license|copyright|redistribut|warranty"


def detect_licences(
    documents_df: DataFrame,
    sentence_patterns: Mapping[str, str] = SENTENCE_PATTERNS,
    rules: Sequence[tuple[str, str, str]] = RULES,
    keywords: Sequence[str] = KEYWORDS,
) -> DataFrame:
    """Add `licence_sentences`, `licences` and `licence_category` columns.

    These hold the ordered sentence ids, the distinct licences in order of appearance, and the most restrictive of
    their `CATEGORIES`. The category is "unknown" if there are legal sentences but no rule matches, and "none" if there
    are no legal sentences, as in null or empty text. Document ids are not used, and everything runs in the JVM without
    a shuffle.
    """
    sentence_ids = F.col("licence_sentences")
    rule_indices = F.col("licences")
    licence_names = F.lit([name for name, _, _ in rules])
    category_ranks = F.lit([CATEGORIES.index(category) for _, category, _ in rules])
    strictest_category = F.get(
        F.lit(list(CATEGORIES)),
        F.array_max(F.transform(rule_indices, lambda i: category_ranks[i])),
    )
    return (
        documents_df.withColumn(
            "licence_sentences",
            _identify_sentences(
                _extract_legal_sentences(F.col("text"), keywords), sentence_patterns
            ),
        )
        .withColumn(
            "licences",
            _match_rules(
                sentence_ids,
                [_build_rule_pattern(rule_spec) for _, _, rule_spec in rules],
            ),
        )
        .withColumns(
            {
                "licences": F.array_distinct(
                    F.transform(rule_indices, lambda i: licence_names[i])
                ),
                "licence_category": F.coalesce(
                    strictest_category,
                    F.when(F.size(sentence_ids) > 0, UNKNOWN).otherwise("none"),
                ),
            }
        )
    )


def _extract_legal_sentences(text: Column, keywords: Sequence[str]) -> Column:
    """Return the normalised sentences that contain a keyword. Most texts have no keyword and skip splitting."""

    def has_keyword(lower_text: Column) -> Column:
        return reduce(operator.or_, map(lower_text.contains, keywords))

    def normalise(sentence: Column) -> Column:
        cleaned = F.regexp_replace(
            F.regexp_replace(sentence, r"(?<!\d)\.|\.(?!\d)", " "),
            r"[^\p{L}\p{N}.©]+",
            " ",
        )
        return F.trim(F.replace(cleaned, F.lit("licenc"), F.lit("licens")))

    legal_text = F.filter(F.array(F.lower(text)), has_keyword)
    sentences = F.flatten(
        F.transform(
            legal_text, lambda lower_text: F.split(lower_text, _SENTENCE_END_PATTERN)
        )
    )
    return F.transform(F.filter(sentences, has_keyword), normalise)


def _identify_sentences(
    legal_sentences: Column, sentence_patterns: Mapping[str, str]
) -> Column:
    """Map sentences to their ids, in order. Headings often lack a full stop, so one sentence may yield several ids."""
    sentence_ids = F.lit([*sentence_patterns, UNKNOWN])

    def build_match(position: Column, pattern_index: int) -> Column:
        return F.struct(position.alias("at"), F.lit(pattern_index).alias("order"))

    def find_matches(sentence: Column) -> Column:
        positions = (
            F.regexp_instr(sentence, F.lit(_build_phrase_pattern(pattern)))
            for pattern in sentence_patterns.values()
        )
        fallback_position = F.when(
            sentence.rlike(_STRONG_KEYWORD_PATTERN), F.length(sentence) + 1
        )
        matches = F.array(
            *(
                build_match(position, i)
                for i, position in enumerate([*positions, fallback_position])
            )
        )
        return F.sort_array(F.filter(matches, lambda match: match["at"] > 0))

    def resolve_ids(matches: Column) -> Column:
        def should_keep(match: Column, index: Column) -> Column:
            return (index == 0) | (
                (match["order"] < len(sentence_patterns))
                & (match["at"] > F.get(matches, index - 1)["at"])
            )

        return F.transform(
            F.filter(matches, should_keep), lambda match: sentence_ids[match["order"]]
        )

    return F.flatten(
        F.transform(F.transform(legal_sentences, find_matches), resolve_ids)
    )


def _build_phrase_pattern(pattern: str) -> str:
    return rf"(?<![^ ]){_NOT_NEGATED_PATTERN}(?:{pattern})(?![^ ])"


def _build_rule_pattern(rule_spec: str) -> str:
    """Convert a rule to a regular expression over sentence ids, each wrapped in angle brackets."""
    return "".join(
        f"(?:<(?:{term.rstrip('?')})>){'?' * term.endswith('?')}"
        for term in rule_spec.split()
    )


def _match_rules(sentence_ids: Column, patterns: Sequence[str]) -> Column:
    """Return the rule index of each non-overlapping match, scanning from left to right."""
    sequence = F.concat(F.lit("<"), F.array_join(sentence_ids, "><"), F.lit(">"))
    matches = F.regexp_extract_all(sequence, F.lit("|".join(patterns)), 0)
    return F.transform(
        matches,
        lambda match: F.coalesce(
            *(
                F.when(match.rlike(f"^{pattern}$"), i)
                for i, pattern in enumerate(patterns)
            )
        ),
    )
