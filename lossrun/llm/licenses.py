"""Rule-based licence detection without a shuffle (after German, Manabe and Inoue, 2010).

Each text is split into sentences. Those with a legal keyword are normalised and mapped to known
sentence identifiers, and the identifier sequence is matched against ordered rules. The sequence
matters: a BSD licence with an unknown clause in the middle is not reported as standard BSD.
"""

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lossrun.llm.license_rules import (
    LATER,
    LATER_MARK,
    LEGAL_KEYWORD_PATTERN,
    ALL_RIGHTS_RESERVED,
    RULES,
    SENTENCE_PATTERNS,
)

UNKNOWN = "Unknown"

# Notices are often line-wrapped inside comments, so a line break ends a sentence only before a
# blank line or a word that typically starts a notice, or after an SPDX tag.
_COMMENT_PREFIX = r"[ \t\r/*#;%-]*+"
_SENTENCE_START = (
    "Copyright|Licen[sc]ed|Licen[sc]e:|Released|Distributed|This|All rights|SPDX-|©"
)
_SENTENCE_END = (
    r"[.!?](?<!\b[vV]\.)\s|:(?<=conditions are met:|restrictions:)"
    rf"|\n(?={_COMMENT_PREFIX}(?:\n|{_SENTENCE_START}))"
)
_SPDX_TAG = (
    r"SPDX-License-Identifier:[ \t]*"
    r"(\(?[\w.+-]*[\w+](?: (?:AND|OR|WITH) \(?[\w.+-]*[\w+]\)?){0,16})"
)


def scan_licenses(documents_df: DataFrame) -> DataFrame:
    """Return ``(doc_id, licenses, sentence_ids, unknown_sentences)`` for each input row.

    ``licenses`` holds the sorted, distinct SPDX identifiers found anywhere in ``text``.
    ``sentence_ids`` lists the sentence identifiers in document order. ``unknown_sentences`` counts
    the sentences that contain a legal keyword but match no pattern, and so may need manual review.
    A negated licence statement does not count as a grant.

    Null or empty text yields empty lists. Rows are scanned independently, including duplicates and
    rows with a null id. Other columns are ignored, and empty input returns no rows.
    """
    text = F.col("text").cast("string")
    sentences = F.split(F.regexp_replace(text, _SPDX_TAG, "$0. "), _SENTENCE_END)
    candidates = F.filter(
        F.when(_has_legal_keywords(text), sentences).otherwise(F.array()),
        _has_legal_keywords,
    )
    sentence_structs = F.transform(
        candidates, lambda s: F.struct(s.alias("raw"), normalise(s).alias("plain"))
    )
    classified_df = documents_df.select(
        "doc_id",
        F.transform(sentence_structs, _classify_sentence).alias("sentence_ids"),
    )
    matched_df = classified_df.withColumn("granted", match_rules(F.col("sentence_ids")))
    is_all_rights_reserved = (F.size("granted") == 0) & F.array_contains(
        "sentence_ids", "RightsReserved"
    )
    return matched_df.select(
        "doc_id",
        F.when(is_all_rights_reserved, F.lit([ALL_RIGHTS_RESERVED]))
        .otherwise(F.col("granted"))
        .alias("licenses"),
        "sentence_ids",
        F.size(
            F.filter("sentence_ids", lambda sentence_id: sentence_id == UNKNOWN)
        ).alias("unknown_sentences"),
    )


def normalise(sentence: Column) -> Column:
    """Lowercase a sentence, collapse whitespace and strip punctuation except version dots."""
    standardised = F.regexp_replace(
        F.regexp_replace(F.lower(sentence), "licenc", "licens"), "©", " copyright "
    )
    stripped = F.regexp_replace(standardised, r"(?<!\d)\.|\.(?!\d)", " ")
    return F.trim(F.regexp_replace(stripped, r"[^\p{L}\d.]+", " "))


def match_rules(sentence_ids: Column) -> Column:
    """Return the licences whose rules match the identifiers. Each match consumes its sentences."""
    sequence = F.concat(F.lit(" "), F.array_join(sentence_ids, " "), F.lit(" "))
    for name, identifiers in RULES:
        sequence = F.regexp_replace(
            sequence, f"(?<= ){' '.join(identifiers)}(?= )", f"<{name}>"
        )
    names = F.regexp_extract_all(F.translate(sequence, "~", " "), F.lit("<([^>]*)>"), 1)
    return F.array_sort(F.array_distinct(names))


def _has_legal_keywords(text: Column) -> Column:
    return text.rlike(LEGAL_KEYWORD_PATTERN)


def _classify_sentence(sentence: Column) -> Column:
    raw = sentence["raw"]
    normalised = sentence["plain"]
    spdx_tag = F.translate(F.regexp_extract(raw, _SPDX_TAG, 1), " ", "~")

    def add_case(cases: Column, sentence_pattern: tuple[str, str]) -> Column:
        identifier, pattern = sentence_pattern
        if "{}" not in identifier:
            return cases.when(normalised.rlike(pattern), identifier)
        versioned_id = F.format_string(
            identifier.format("%s"), F.regexp_extract(normalised, pattern, 1)
        )
        sentence_id = F.concat(
            versioned_id, F.when(normalised.rlike(LATER), LATER_MARK).otherwise("")
        )
        return cases.when(normalised.rlike(pattern), sentence_id)

    spdx_case = F.when(spdx_tag != "", F.concat(F.lit("Spdx-"), spdx_tag))
    return reduce(add_case, SENTENCE_PATTERNS, spdx_case).otherwise(UNKNOWN)
