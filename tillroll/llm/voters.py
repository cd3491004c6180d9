"""Labelling functions for toxicity. Each either fires on a text or abstains; its accuracy is estimated, not assumed."""

from collections.abc import Mapping, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column

from tillroll.llm.batches import map_texts
from tillroll.llm.terms import TermFeatures, TermMatcher

# Common abusive English words and stems.
LEXICONS = {
    "insults": "idiot idiot* moron moron* imbecil* stupid stupid* dumb dumbass loser losers fool clown jerk".split(),
    "contempt": "pathetic worthless disgusting despicable repulsive revolting vile useless hideous".split(),
    "dehumanising": "scum scumbag trash vermin filth filthy garbage parasites subhuman maggots cockroaches".split(),
    "profanity": "fuck fuck* shit shitty bitch bitch* bastard bastards asshol* crap damn bullshit wanker".split(),
}

# Regular expressions for hostile phrases and writing styles, in RE2 syntax.
PATTERNS = {
    "name_calling": r"(?i)\byou(?:'re| are) (?:such |nothing but |just )an? ",
    "dismissal": r"(?i)\b(?:shut up|get lost|go to hell|drop dead|(?:nobody|no one) (?:likes|wants) you)\b",
    "threat": r"(?i)\b(?:i(?:'ll| will) (?:kill|hurt|destroy) you|kill yourself|you (?:should|deserve to) die)\b",
    "masked_word": r"(?i)[a-z][*#]{2,}[a-z ]|\b(?:sh[1!]t|b[1!]tch|[i1]d[1!]ot|a\$\$)",
    "shouting": r"[A-Z]{3,} [A-Z]{3,}!|!!!",
}

MINED_LEXICONS = 7
MAX_LABELLING_FUNCTIONS = 18

_TOXIC_PER_CLEAN = 4


class LabellingFunctions(NamedTuple):
    """Named term lexicons and regex patterns. Function `i` in `names` sets the bit 2**i of the vote bitmask."""

    lexicons: Mapping[str, Sequence[str]]
    patterns: Mapping[str, str]

    @property
    def names(self) -> list[str]:
        return [*self.lexicons, *self.patterns]

    def ballot(self, text: Column) -> Column:
        """Return a bitmask of the functions that fire on the text. Their number is capped so all masks can be counted."""
        if len(self.names) > MAX_LABELLING_FUNCTIONS:
            raise ValueError(
                f"there can be at most {MAX_LABELLING_FUNCTIONS} voters; merge some lexicons"
            )
        terms = sorted({term for lexicon in self.lexicons.values() for term in lexicon})
        term_masks = np.zeros(len(terms), np.int64)
        for bit, lexicon in enumerate(self.lexicons.values()):
            term_masks[np.isin(terms, lexicon)] |= 1 << bit
        matcher = TermMatcher(terms)
        patterns = list(enumerate(self.patterns.values(), start=len(self.lexicons)))

        def compute_votes(texts: pa.Array) -> pa.Array:
            vote_masks = np.array(
                [
                    np.bitwise_or.reduce(term_masks[matcher(text)])
                    for text in texts.to_pylist()
                ]
            )
            for bit, pattern in patterns:
                vote_masks[np.asarray(pc.match_substring_regex(texts, pattern))] |= (
                    1 << bit
                )
            return pa.array(vote_masks)

        return map_texts(text, lambda: compute_votes, "bigint")


def mine_lexicons(features: TermFeatures) -> dict[str, list[str]]:
    """Build lexicons from labelled examples, to cover languages and slang that the fixed lists miss.

    Terms are selected greedily, strongest first. A term is skipped if it newly flags clean examples without also adding
    several times as many toxic ones, which indicates a harmless word that merely co-occurs with toxic ones.
    """
    flagged = np.zeros(len(features.targets), bool)
    selected_terms = []
    for term, example_indices in zip(features.terms, features.holders):
        new_targets = features.targets[example_indices[~flagged[example_indices]]]
        if new_targets.sum() >= _TOXIC_PER_CLEAN * (1 - new_targets).sum():
            flagged[example_indices] = True
            selected_terms.append(term)
    num_lexicons = min(MINED_LEXICONS, len(selected_terms))
    return {
        f"mined_{index}": selected_terms[index::num_lexicons]
        for index in range(num_lexicons)
    }
