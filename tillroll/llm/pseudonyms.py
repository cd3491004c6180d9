"""Replace PII with keyed, format-preserving pseudonyms.

Email addresses, IBANs, card numbers, US social security numbers, IPv4 addresses, phone numbers and dates are detected,
validated and permuted within their format. A value maps to the same pseudonym in every document without a lookup table
or a shuffle, and anyone with the key can reverse the mapping.
"""

import re

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.llm.batches import map_texts
from tillroll.llm.feistel import KeyedPermutation
from tillroll.llm.personal_formats import PII_FORMATS

# Prefilter: every PII format contains one of these characters, and none spans a line break.
_PII_HINT_PATTERN = "[0-9@]"
_CANDIDATE_LINE_PATTERN = re.compile(
    rf"^[^\n0-9@]*+{_PII_HINT_PATTERN}.*", re.MULTILINE
)
_RESULT_SCHEMA = "struct<text: string, spans: array<struct<start: bigint, length: bigint, kind: string>>>"
_SPAN_ARROW_TYPE = pa.struct(
    [("start", pa.int64()), ("length", pa.int64()), ("kind", pa.string())]
)
_RESULT_ARROW_TYPE = pa.struct(
    [("text", pa.string()), ("spans", pa.list_(_SPAN_ARROW_TYPE))]
)


def pseudonymise(documents: DataFrame, key: bytes) -> DataFrame:
    """Replace PII in `text` and add `pseudonyms`, the `start`, `length` and `kind` of each replacement in the new text.

    Offsets are 0-based and counted in code points. Null text and text without valid PII are returned unchanged, with
    no pseudonyms. Document ids do not affect the result. The key is sent to the executors with the job.
    """
    return _rewrite_documents(documents, key, step=1)


def depseudonymise(documents: DataFrame, key: bytes) -> DataFrame:
    """Reverse `pseudonymise`. Only zero padding and month abbreviation in dates may differ from the original."""
    return _rewrite_documents(documents, key, step=-1)


def _rewrite_documents(documents: DataFrame, key: bytes, step: int) -> DataFrame:
    if not key:
        raise ValueError("the key must not be empty")
    permute = KeyedPermutation(key, step)

    def rewrite_batch(texts: pa.Array) -> pa.Array:
        results = [(None, [])] * len(texts)
        for index in np.flatnonzero(pc.match_substring_regex(texts, _PII_HINT_PATTERN)):
            results[index] = rewrite_text(texts[index].as_py(), permute)
        return pa.array(results, _RESULT_ARROW_TYPE)

    rewritten = documents.withColumn(
        "pseudonyms", map_texts(F.col("text"), lambda: rewrite_batch, _RESULT_SCHEMA)
    )
    result = F.col("pseudonyms")
    return rewritten.withColumns(
        {"text": F.coalesce(result["text"], "text"), "pseudonyms": result["spans"]}
    )


def rewrite_text(
    text: str, permute: KeyedPermutation
) -> tuple[str, list[tuple[int, int, str]]]:
    """Return the text with every valid PII value permuted, and the (start, length, kind) span of each replacement."""
    parts = []
    spans = []
    input_offset = 0
    output_offset = 0
    for line in _CANDIDATE_LINE_PATTERN.finditer(text):
        for start, end, kind, replacement in _find_replacements(line[0], permute):
            unchanged = text[input_offset : line.start() + start]
            parts += [unchanged, replacement]
            spans.append((output_offset + len(unchanged), len(replacement), kind))
            input_offset = line.start() + end
            output_offset = output_offset + len(unchanged) + len(replacement)
    return "".join([*parts, text[input_offset:]]), spans


def _find_replacements(
    line: str, permute: KeyedPermutation
) -> list[tuple[int, int, str, str]]:
    """Return sorted (start, end, kind, replacement) tuples. Valid matches are masked so later formats skip them."""
    replacements = []

    def record_and_mask(match: re.Match) -> str:
        replacement = rewrite(match, permute)
        if replacement is None:
            return match[0]
        replacements.append((*match.span(), kind, replacement))
        return "\0" * len(match[0])

    for kind, pattern, rewrite in PII_FORMATS:
        line = pattern.sub(record_and_mask, line)
    return sorted(replacements)
