"""Finding and redacting personal data, with SQL functions alone.

Four base kinds are certain from their format and always stay. For everything less clear, generous patterns propose
spans that may overlap, boosted trees judge each by its format and context, and its calibrated probability is held
against a threshold for its kind.
"""

from collections.abc import Callable, Mapping
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_position,
    coalesce,
    col,
    concat,
    count,
    create_map,
    desc,
    exists,
    explode,
    expr,
    forall,
    format_string,
    isnotnull,
    lead,
    length,
    lit,
    make_valid_utf8,
    regexp_extract,
    regexp_replace,
    reverse,
    sort_array,
    split,
    struct,
    transform,
    translate,
    upper,
    when,
    zip_with,
)

from tallyhouse.llm.batches import sanitize_text
from tallyhouse.llm.sampling import deterministic_uniform
from tallyhouse.llm.spans import (
    bind,
    count_matches,
    find_matches,
    redact,
    apply_if_nonempty,
    with_context,
    transform_with_prior_max_end,
)
from tallyhouse.llm.trees import (
    feature_array,
    fit_boosted_trees,
    score_candidates,
    sample_training_set,
)
from tallyhouse.sources.scratch import materialize

MAX_EXAMPLES = 50_000
CALIBRATION_SHARE = 0.25
DEFAULT_THRESHOLD = 0.5
SPANS_SCHEMA = "array<struct<kind: string, start: int, end: int, score: double>>"


class BaseKind(NamedTuple):
    """A pattern, a cheap ``sign`` without which a text has no match, and the test that a match must pass."""

    sign: str
    pattern: str
    is_valid: Callable[[Column], Column]


class CandidateGenerator(NamedTuple):
    """A pattern, its ``sign``, and the words before a match that speak for it."""

    sign: str
    pattern: str
    cues: str


def _extract_digits(value: Column) -> Column:
    return regexp_replace(value, "[^0-9]", "")


def _is_card_number(value: Column) -> Column:
    def luhn_term(digit: Column, place: Column) -> Column:
        return (
            when(place % 2 == 1, translate(digit, "0123456789", "0246813579"))
            .otherwise(digit)
            .cast("int")
        )

    def passes(digits: Column) -> Column:
        total = aggregate(
            transform(split(reverse(digits), ""), luhn_term), lit(0), lambda a, b: a + b
        )
        return when(length(digits).between(14, 19), total % 10 == 0).otherwise(False)

    return bind(_extract_digits(value), passes)


def _is_ip_address(value: Column) -> Column:
    return forall(
        split(value, r"\."),
        lambda part: coalesce(part.try_cast("int") <= 255, lit(False)),
    )


DIGIT = "[0-9]"
# The look-behinds and possessive repeats change no match. They keep time linear and the stack flat on very long runs.
BASE_KINDS = {
    "email": BaseKind(
        "@",
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        isnotnull,
    ),
    "ip": BaseKind(
        DIGIT, r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++", _is_ip_address
    ),
    "card": BaseKind(DIGIT, r"[0-9](?:[ -]?[0-9])++", _is_card_number),
    "phone": BaseKind(
        DIGIT,
        r"\+[0-9][ ().0-9-]+[0-9]",
        lambda value: length(_extract_digits(value)).between(10, 15),
    ),
}
GENERATORS = {
    "email_variant": CandidateGenerator(
        r"[@\[(]| (?i:dot |at [^ .]{1,63}+\.\S)",
        r"(?iU)(?<![\w.+-])[\w.+-]{1,64}+(?: ?[\[(]at[\])] ?| at | ?@ ?)[\w-]{1,63}+"
        r"(?:(?: ?[\[(]dot[\])] ?| dot |\.)[\w-]{2,63}+){1,5}(?<=\p{L}{2})(?!@)",
        "e-?mail|contact|write",
    ),
    "device_address": CandidateGenerator(
        ":",
        r"(?<![\w:])\p{XDigit}{0,4}+(?::\p{XDigit}{0,4}+){2,7}(?![\w:])",
        "address|client|host|ip|ipv6|mac",
    ),
    "local_phone": CandidateGenerator(
        DIGIT,
        r"(?<![\w+])(?:\(?[0-9]{3}\)?[ .-][0-9]{3}[.-][0-9]{4}|\(?[0-9][ ().0-9-]{5,18}[0-9])(?!\w)",
        "call|cell|dial|fax|mobile|phone|tel|telephone",
    ),
    "account_number": CandidateGenerator(
        DIGIT,
        r"(?<!\w)(?:[A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]{4}){3,7}(?: ?[0-9]{1,3})?"
        r"|[0-9]{4}(?:[ .-][0-9]{4}){3}|[0-9]{13,19})(?!\w)",
        "account|amex|card|iban|mastercard|visa",
    ),
    "national_id": CandidateGenerator(
        DIGIT,
        r"(?<![\w-])[0-9]{3}[ -]?[0-9]{2}[ -]?[0-9]{4}(?![\w-])",
        "national|passport|security|ssn|taxpayer",
    ),
    "birth_date": CandidateGenerator(
        DIGIT,
        r"(?<!\w)(?:[0-9]{4}-[0-9]{2}-[0-9]{2}|[0-9]{1,2}[./][0-9]{1,2}[./][0-9]{4})(?!\w)",
        "birth|birthday|born|dob",
    ),
}
KINDS = (*BASE_KINDS, *GENERATORS)
# Words before a number that belongs to a thing, and units after one that is a quantity.
NON_PII_CUES = "build|code|doi|invoice|isbn|order|part|price|published|ref|serial|sku|ticket|total|tracking|version"
# What grouped digits never have: two marks in a row, an unmatched bracket, a lone digit beside a dot, a decimal point,
# or a date after another number.
INVALID_DIGIT_GROUPING = (
    r"[ .-]{2}|^[^(]*\)|\([^)]*$|(?<![0-9])[0-9]\.|\.[0-9](?![0-9])|^[^.]*\.[^.]*$"
    r"| (?:19|20)[0-9]{2}-[01][0-9]-[0-3][0-9]"
)
UNITS = "bytes|dollars|eur|euros|kg|km|ms|units|usd"


@dataclass(frozen=True)
class PiiModel:
    """SQL for a candidate's calibrated probability, and the probability from which each kind is redacted."""

    probability_sql: str
    thresholds: Mapping[str, float]


def train_pii_model(
    annotated: DataFrame,
    max_examples: int = MAX_EXAMPLES,
    n_trees: int = 12,
    depth: int = 6,
    beta: float = 2.0,
) -> PiiModel:
    """Fit the trees on at most ``max_examples`` candidates from texts with their true ``spans``.

    A candidate is true if a span has its ``start`` and ``end``, and its ``kind`` or a base kind; both true and false
    ones must occur. A quarter of the texts are set aside. On them the margins are scaled to probabilities, and each
    kind gets the threshold with the best F-score, in which recall counts ``beta`` times as much as precision.
    """
    own = col("candidate")

    def is_same(span: Column) -> Column:
        is_kind = (span["kind"] == own["kind"]) | span["kind"].isin(*BASE_KINDS)
        return is_kind & (span["start"] == own["start"]) & (span["end"] == own["end"])

    candidate = explode(_candidates(sanitize_text())).alias("candidate")
    rows = (
        annotated.select("text", "spans")
        .distinct()
        .select(deterministic_uniform("text").alias("draw"), "spans", candidate)
    )
    label = exists("spans", is_same).eqNullSafe(True).cast("double").alias("label")
    examples = sample_training_set(
        rows.select("draw", "candidate.kind", "candidate.features", label), max_examples
    )
    is_aside = deterministic_uniform("draw") < CALIBRATION_SHARE
    margin_sql = fit_boosted_trees(examples.where(~is_aside), n_trees, depth)

    aside = examples.where(is_aside).select(
        "kind", "label", struct("features").alias("candidate")
    )
    aside = materialize(aside.select("kind", "label", expr(margin_sql).alias("margin")))
    scaling = _fit_platt_scaling(aside)
    calibrated = aside.withColumn("probability", expr(scaling.format("margin")))
    return PiiModel(scaling.format(margin_sql), _tune_thresholds(calibrated, beta))


def find_pii(docs: DataFrame, model: PiiModel) -> DataFrame:
    """Add ``pii``: spans with ``kind``, ``start`` and ``end`` in code points, and ``score``, by start and then kind.

    Each base kind has the leftmost non-overlapping matches of its pattern that pass its test, with score 1. Any other
    span is kept if it reaches its threshold and does not lie within another; of equal spans the likelier stays. A null
    or empty text has no spans, and one of any length is searched whole, with U+FFFD for bytes that are not UTF-8.
    Repeated rows all stay, a column ``pii`` is replaced, and no rows give no rows. Nothing is shuffled.
    """
    text = sanitize_text()
    thresholds = create_map(
        *(lit(x) for pair in model.thresholds.items() for x in pair)
    )

    def selected(candidate: Column, score: Column) -> Column:
        span = struct(candidate["kind"], candidate["start"], candidate["end"], score)
        return when(score >= thresholds[candidate["kind"]], span)

    added = array_compact(
        zip_with("pii", score_candidates("pii", model.probability_sql), selected)
    ).cast(SPANS_SCHEMA)
    spans = apply_if_nonempty(concat(find_base_spans(text), added), _drop_nested_spans)
    return docs.withColumn("pii", _candidates(text)).withColumn("pii", spans)


def redact_pii(docs: DataFrame, model: PiiModel) -> DataFrame:
    """``find_pii``, and ``redacted``: the text with the kind of each span in its place, such as ``[EMAIL]``."""
    text = make_valid_utf8("text")
    redacted = redact(
        text, col("pii"), lambda span: format_string("[%s]", upper(span["kind"]))
    )
    return find_pii(docs, model).withColumn("redacted", redacted)


def find_base_spans(text: Column) -> Column:
    """The spans of the base kinds, in no particular order."""

    def valid(kind: str, found: Column) -> Column:
        passing = F.filter(found, lambda span: BASE_KINDS[kind].is_valid(span["value"]))
        return transform(
            passing,
            lambda span: struct(lit(kind), span["start"], span["end"], lit(1.0)),
        )

    return _match_all_kinds(
        text, BASE_KINDS, lambda kind, found: valid(kind, found).cast(SPANS_SCHEMA)
    )


def _match_all_kinds(
    text: Column, kinds: Mapping, convert: Callable[[str, Column], Column]
) -> Column:
    """The converted matches of every kind. Kinds that share a sign are skipped together if the text lacks it."""
    groups = []
    for sign in dict.fromkeys(rule.sign for rule in kinds.values()):
        found = [
            convert(kind, find_matches(text, rule.pattern))
            for kind, rule in kinds.items()
            if rule.sign == sign
        ]
        groups.append(when(text.rlike(sign), concat(*found)).otherwise(array()))
    return concat(*groups)


def _candidates(text: Column) -> Column:
    def named(kind: str, found: Column) -> Column:
        return transform(found, lambda span: span.withField("kind", lit(kind)))

    spans = with_context(text, _match_all_kinds(text, GENERATORS, named))
    return transform(
        spans, lambda span: span.withField("features", _extract_features(span))
    )


def _extract_features(candidate: Column) -> Column:
    kind, value, before, after = (
        candidate[name] for name in ("kind", "value", "before", "after")
    )

    def follows(cues: str) -> Column:
        return before.rlike(rf"(?i)\b(?:{cues})\b(?:\W+[a-z]+){{0,2}}\W*\z")

    has_cue = coalesce(
        *(when(kind == name, follows(rule.cues)) for name, rule in GENERATORS.items())
    )
    form = [
        length(value),
        length(regexp_extract(value, "[0-9]+", 0)),
        length(regexp_extract(value, "[0-9]*$", 0)),
        *(
            count_matches(value, pattern)
            for pattern in ("[0-9]", "[0-9]+", r"\p{L}", r"\.", "-", " ", ":", r"[(\[]")
        ),
        value.rlike(r"(?i)@|\bdot\b|[(\[]at|\w::"),
        value.rlike(INVALID_DIGIT_GROUPING),
        _is_card_number(value),
    ]
    context = [
        has_cue,
        follows(NON_PII_CUES),
        before.rlike(r"://\S*\z|\w[/.#-]\z") | after.rlike(r"^[/.-]\w"),
        after.rlike(rf"(?i)^ ?(?:%|(?:{UNITS})\b)"),
        before.rlike(r"[0-9][ ().-]{1,2}\z") | after.rlike("^[ ().-]{1,2}[0-9]"),
    ]
    return feature_array([*(kind == name for name in GENERATORS), *form, *context])


def _drop_nested_spans(spans: Column) -> Column:
    def unless_nested(span: Column, reach: Column) -> Column:
        return when(span["kind"].isin(*BASE_KINDS) | (span["end"] > reach), span)

    widest_first = _sort_spans(
        spans, lambda span: [span["start"], -span["end"], -span["score"]]
    )
    kept = bind(
        widest_first,
        lambda ordered: array_compact(
            transform_with_prior_max_end(ordered, unless_nested)
        ),
    )
    return _sort_spans(kept, lambda span: [span["start"]])


def _sort_spans(spans: Column, keys: Callable[[Column], list[Column]]) -> Column:
    def keyed(span: Column) -> Column:
        return struct(
            *keys(span),
            array_position(lit(list(KINDS)), span["kind"]),
            span.alias("span"),
        )

    return sort_array(transform(spans, keyed))["span"]


def _fit_platt_scaling(aside: DataFrame) -> str:
    """SQL from a margin, at ``{}``, to a probability. With a single label to go by, the trees' own scale stays."""
    slope, intercept = 2.0, 0.0
    if aside.select("label").distinct().count() == 2:
        vectors = aside.select(
            array_to_vector(array("margin")).alias("features"), "label"
        )
        fitted = LogisticRegression(regParam=0.001, tol=1e-4).fit(vectors)
        slope = float(fitted.coefficients[0])
        intercept = fitted.intercept
    return f"1 / (1 + exp(-({slope!r}D * ({{}}) + {intercept!r}D)))"


def _tune_thresholds(calibrated: DataFrame, beta: float) -> dict[str, float]:
    """For each kind, the middle of the gap below the probability at which the F-score is best."""
    levels = calibrated.groupBy("kind", "probability").agg(
        F.sum("label").alias("true"), count("*").alias("all")
    )
    of_kind = Window.partitionBy("kind")
    falling = of_kind.orderBy(desc("probability"))
    f_score = F.sum("true").over(falling) / (
        beta**2 * F.sum("true").over(of_kind) + F.sum("all").over(falling)
    )
    threshold = (
        col("probability") + lead("probability", default=0.0).over(falling)
    ) / 2
    cuts = levels.select(
        "kind",
        struct(f_score.alias("f_score"), threshold.alias("threshold")).alias("cut"),
    )
    best = (
        cuts.where(col("cut.f_score") > 0)
        .groupBy("kind")
        .agg(F.max("cut")["threshold"])
    )
    return dict.fromkeys(GENERATORS, DEFAULT_THRESHOLD) | dict(best.collect())
