"""Attendance and voting at shareholder meetings. Assumes one meeting per symbol."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, lit, max_by, to_date, when

from tallyhouse.functions.exact import null_to_zero, sum_if, truncated_percent
from tallyhouse.functions.text import padded_id
from tallyhouse.ledger.requests import get_requests_by_kind
from tallyhouse.operators.joins import flag_matches, lookup_join
from tallyhouse.operators.ordered import running_totals
from tallyhouse.operators.replay import REQUEST_ORDER
from tallyhouse.operators.snapshots import first_per_key
from tallyhouse.registry.facts import get_latest_snapshot_rows

ATTENDEE_KEY = ["symbol", "party"]


def _filter_party_requests(requests: DataFrame, kind: str) -> DataFrame:
    return requests.where((col("kind") == kind) & col("party").isNotNull())


def get_attendees(requests: DataFrame) -> DataFrame:
    """Return each party's first sign-in per meeting, with its declared share count."""
    first_sign_ins = first_per_key(
        _filter_party_requests(requests, "attend"), ATTENDEE_KEY, REQUEST_ORDER
    )
    return first_sign_ins.select(
        *ATTENDEE_KEY,
        "request_id",
        "full_name",
        null_to_zero("quantity").alias("shares")
    )


def refused_sign_ins(requests: DataFrame) -> DataFrame:
    """Return the sign-ins rejected because the party is null or has already signed in."""
    sign_ins = get_requests_by_kind(
        requests, ["attend"], "party", "full_name", "quantity"
    )
    status = when(col("party").isNull(), "no_party").otherwise("second_sign_in")
    return sign_ins.join(get_attendees(requests), "request_id", "left_anti").withColumn(
        "status", status
    )


def get_daily_ballots(requests: DataFrame) -> DataFrame:
    """Return the latest ballot per meeting, voter and day. A null choice represents a blank ballot."""
    ballots = _filter_party_requests(requests, "vote").select(
        *ATTENDEE_KEY,
        to_date("requested_at").alias("vote_date"),
        *REQUEST_ORDER,
        "choice"
    )
    return first_per_key(
        ballots,
        [*ATTENDEE_KEY, "vote_date"],
        [desc(col_name) for col_name in REQUEST_ORDER],
    )


def _with_latest_choice(attendees: DataFrame, ballots: DataFrame) -> DataFrame:
    latest_choices = ballots.groupBy(*ATTENDEE_KEY).agg(
        max_by("choice", "vote_date").alias("choice")
    )
    return attendees.join(latest_choices, ATTENDEE_KEY, "left")


def build_meeting_attendance(
    attendees: DataFrame, ballots: DataFrame, companies: DataFrame, register: DataFrame
) -> DataFrame:
    """Enrich ``attendees`` with their percentage of issued shares, latest ballot choice and a registered-holder flag."""
    voters = lookup_join(
        _with_latest_choice(attendees, ballots),
        companies.select("symbol", "issued_shares"),
        "symbol",
    )
    flagged_voters = flag_matches(
        voters.withColumn("padded_id", padded_id("party")),
        get_latest_snapshot_rows(register).withColumn(
            "padded_id", padded_id("national_id")
        ),
        ["symbol", "padded_id"],
        "is_holder",
    )
    pct = truncated_percent("shares", "issued_shares", 3)
    return flagged_voters.select(
        *ATTENDEE_KEY, "full_name", "shares", pct.alias("pct"), "choice", "is_holder"
    )


def tally_votes(attendees: DataFrame, ballots: DataFrame) -> DataFrame:
    """Rank each meeting's choices by share-weighted votes. Abstentions and blank ballots are totalled at place 0."""
    vote_totals = (
        _with_latest_choice(attendees, ballots)
        .groupBy("symbol", "choice")
        .agg(F.sum("shares").alias("votes"))
    )
    is_void = col("choice").isNull()
    rank = col("place")
    ranked_choices = running_totals(
        vote_totals.where(~is_void),
        ["symbol"],
        -col("votes"),
        ["choice"],
        {"place": lit(1)},
    )
    void_totals = vote_totals.groupBy("symbol").agg(
        sum_if(is_void, "votes").alias("votes"), lit(0).alias("place")
    )
    outcome = (
        when(rank == 0, "void")
        .when(rank == 1, "elected")
        .when(rank == 2, "alternate")
        .otherwise("other")
    )
    return ranked_choices.unionByName(void_totals, allowMissingColumns=True).select(
        "symbol", rank.cast("int"), "choice", "votes", outcome.alias("outcome")
    )
