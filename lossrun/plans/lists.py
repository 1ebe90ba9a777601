"""Score all claims once, then serve claim lists and searches from the precomputed scores."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lossrun.operators import dashboard, fraud
from lossrun.operators.features import with_risk_score
from lossrun.plans.reports import SCORED_CLAIMS
from lossrun.scale.ordering import top_ranked, with_row_number
from lossrun.sources.outputs import OutputFolder
from lossrun.sources.scratch import release_unused

SHOWN_COLUMNS = (
    "customer_name",
    "policy_type",
    "claim_amount",
    "claim_status",
    "location_state",
    "claim_date",
    "risk_score",
    "fraud_risk_score",
)


def _rank_top_risk(scored: DataFrame) -> DataFrame:
    return dashboard.riskiest(scored).withColumnRenamed("risk_rank", "rank")


def _rank_pending(scored: DataFrame) -> DataFrame:
    pending = scored.filter("claim_status = 'Pending'")
    return top_ranked(pending, fraud.review_order(), fraud.QUEUE_LENGTH, "rank")


def _rank_for_review(scored: DataFrame) -> DataFrame:
    return with_row_number(scored, fraud.review_order(), "rank")


def _rank_suspicious(scored: DataFrame) -> DataFrame:
    return _rank_for_review(scored.filter("suspicious_flag = 1"))


LISTS = {
    "top_risk": _rank_top_risk,
    "suspicious": _rank_suspicious,
    "pending": _rank_pending,
    "grid": _rank_for_review,
}


def write_scores(claims: DataFrame, output: OutputFolder) -> None:
    """Write all claims with their risk and fraud scores, overwriting any previous scores."""
    scored = with_risk_score(fraud.score_fraud(claims), ledger=claims)
    columns = [*claims.columns, "claim_frequency", "risk_score", *fraud.FRAUD_COLUMNS]
    stored = output.write(SCORED_CLAIMS, scored.select(*dict.fromkeys(columns)))
    release_unused(output.spark, stored.count())


def read_scores(output: OutputFolder) -> DataFrame:
    """Read the latest scored claims, written by either ``write_scores`` or a batch run.

    Raises ``FileNotFoundError`` if no scores have been written.
    """
    output.require([SCORED_CLAIMS])
    scored = output.read(SCORED_CLAIMS)
    return scored if "risk_score" in scored.columns else with_risk_score(scored)


def claim_list(output: OutputFolder, name: str) -> DataFrame:
    """Return the named claim list from ``LISTS``, numbered by ``list_rank``."""
    return _to_list_rows(LISTS[name](read_scores(output)), name, "rank")


def search(output: OutputFolder, text: str) -> DataFrame:
    """Return claims whose name or id contains ``text``, ignoring case, as list ``search:text``."""
    matches = dashboard.search_claims(read_scores(output), [text], shown=SHOWN_COLUMNS)
    return _to_list_rows(matches, f"search:{text}", "hit_rank")


def _to_list_rows(ranked: DataFrame, name: str, rank_column: str) -> DataFrame:
    list_rank = F.col(rank_column).cast("long").alias("list_rank")
    return ranked.select(
        F.lit(name).alias("list_name"), "claim_id", list_rank, *SHOWN_COLUMNS
    )
