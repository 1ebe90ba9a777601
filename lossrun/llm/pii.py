"""Format-preserving PII pseudonymisation using built-in Spark functions, without a shuffle.

Card, account, phone and social security numbers, network addresses, dates, emails and secrets are
matched by a single regex, validated, and replaced using a keyed permutation within their format.
The mapping is one-to-one, deterministic across documents and runs, and reversible with the key.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lossrun.llm.feistel import permute
from lossrun.llm.pii_formats import FORMATS, KEY_PREFIXES, PiiFormat, interleave

# A match must not be part of a word or a longer number. A date may be followed by a time.
_LEFT_BOUNDARY = r"(?<![\p{L}\d])(?!(?<=\d[./-])\d)"
_RIGHT_BOUNDARY = r"(?:(?![\p{L}\d])(?!(?<=\d)[./-]\d)|(?=T\d\d:))"
CANDIDATE_PATTERN = (
    f"{_LEFT_BOUNDARY}(?:{'|'.join(fmt.pattern for fmt in FORMATS)}){_RIGHT_BOUNDARY}"
)
# Every candidate contains a match for this prefilter, which is much cheaper than the full regex.
_PREFILTER_PATTERN = rf"""[\d@=:"']|{KEY_PREFIXES}"""


def pseudonymise(documents: DataFrame, key: str, report: bool = True) -> DataFrame:
    """Replace PII in ``text`` and, if ``report`` is set, list the replacements in ``pii``.

    Each ``pii`` entry has a ``kind`` and a ``pseudonym``, in order of appearance. Values that fail
    validation, such as a card number with a wrong check digit or 30 February, are left unchanged.
    Null or empty text is unchanged and gets an empty list. Rows are processed independently,
    including duplicates. Other columns are preserved, except that the report overwrites an existing
    ``pii`` column. Empty input returns no rows.

    A digest of ``key`` is a literal in the query plan, so treat plans and event logs as secrets.
    """
    return _replace(documents, key, report, inverse=False)


def depseudonymise(documents: DataFrame, key: str) -> DataFrame:
    """Reverse ``pseudonymise``. Only day and month zero-padding may differ from the original."""
    return _replace(documents, key, report=False, inverse=True)


def _replace(documents: DataFrame, key: str, report: bool, inverse: bool) -> DataFrame:
    def encode(candidate: Column) -> Column:
        def build_cipher_input(fmt: PiiFormat) -> Column:
            symbols, radices = fmt.encode(candidate["value"])
            tweak = fmt.tweak(candidate["value"])
            return F.struct(
                symbols.alias("symbols"), radices.alias("radices"), tweak.alias("tweak")
            )

        return candidate.withField(
            "code", _dispatch_by_format(candidate, build_cipher_input)
        )

    def apply_cipher(candidate: Column) -> Column:
        encoded = candidate["code"]
        permuted = permute(
            encoded["symbols"], encoded["radices"], encoded["tweak"], key, inverse
        )
        return candidate.withField("image", permuted)

    def decode(candidate: Column) -> Column:
        kind = _dispatch_by_format(candidate, lambda fmt: F.lit(fmt.kind))
        decoded = _dispatch_by_format(
            candidate, lambda fmt: fmt.decode(candidate["value"], candidate["image"])
        )
        return F.struct(
            kind.alias("kind"),
            F.coalesce(decoded, candidate["value"]).alias("pseudonym"),
        )

    def rewrite_text(candidates: Column) -> Column:
        replacements = F.filter(candidates, lambda entry: entry["kind"].isNotNull())
        rewritten = interleave(
            F.split(text, CANDIDATE_PATTERN), candidates["pseudonym"]
        )
        new_text = F.when(F.size(replacements) > 0, rewritten).otherwise(text)
        return F.struct(new_text.alias("text"), replacements.alias("pii"))

    text = F.col("text").cast("string")
    matches = F.regexp_extract_all(text, F.lit(CANDIDATE_PATTERN), 0)
    candidates = F.when(text.rlike(_PREFILTER_PATTERN), matches).otherwise(F.array())
    for step in (_detect_format, encode, apply_cipher, decode):
        candidates = F.transform(candidates, step)

    # explode evaluates its input once per row, however often later steps reference the result.
    result_df = documents.withColumn(
        "text", F.explode(F.transform(F.array(candidates), rewrite_text))
    )
    return result_df.withColumns(
        {name: F.col("text")[name] for name in ["text", "pii"][: 1 + report]}
    )


def _detect_format(value: Column) -> Column:
    """Return a struct of the value and its ``FORMATS`` index, which is null if validation fails."""
    cases = (
        F.when(value.rlike(f"^(?:{fmt.pattern})$"), F.when(fmt.is_valid(value), index))
        for index, fmt in enumerate(FORMATS)
    )
    return F.struct(value.alias("value"), F.coalesce(*cases).alias("format"))


def _dispatch_by_format(
    candidate: Column, build_expr: Callable[[PiiFormat], Column]
) -> Column:
    cases = (
        F.when(candidate["format"] == index, build_expr(fmt))
        for index, fmt in enumerate(FORMATS)
    )
    return F.coalesce(*cases)
