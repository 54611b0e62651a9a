"""Finding credentials in text, with SQL functions alone.

A generous pattern proposes assigned values and every long token that is not a plain word. A random forest, trained on
labelled findings, then removes the false positives: links, digests, identifiers, code, placeholders and the like.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    col,
    length,
    lit,
    lower,
    make_valid_utf8,
    regexp_replace,
    split,
    struct,
    transform,
    try_divide,
    when,
    zip_with,
)

from tallyhouse.llm.batches import sanitize_text
from tallyhouse.llm.sampling import deterministic_uniform
from tallyhouse.llm.spans import count_matches, find_matches, redact, with_context
from tallyhouse.llm.trees import (
    feature_array,
    fit_forest,
    score_candidates,
    sample_training_set,
)

MAX_EXAMPLES = 50_000
REDACTION = "[SECRET]"

# How the tokens of well-known issuers begin.
ISSUER_PREFIXES = "A[KS]IA|AIza|eyJ|gh[oprsu]_|github_pat_|glpat-|hf_|npm_|[rs]k_live_|sk-|xox[abprs]-|-----BEGIN"
# Words before a value that say what it is.
KEY_WORDS = "token|secret|key|auth|authorization|bearer|credentials?"
PASSWORD_WORDS = "password|passwd|pwd|passphrase|_pass"
DIGEST_WORDS = r"commit|sha-?\d*|md5|checksum|digest|etag|revision|hash|integrity|[_\W]id|uuid|base64"
SECRET_ASSIGNMENT = (
    rf"""(?i:{KEY_WORDS}|{PASSWORD_WORDS})["']?\]? {{0,3}}(?::=|=>|[=:]) {{0,3}}"""
)
# What follows an unquoted value before any white space: the next parameter, an end tag, or closing punctuation.
VALUE_END = r"""[&;][A-Za-z_]{2,30}=|</|[.,;"'`)\]}]{1,4}(?!\S)"""
# A private key, a credential's whole value in either quotes or none, any other quoted word, a URL's password, and a
# long token that is no plain word.
CANDIDATE = "|".join(
    (
        r"-----BEGIN [A-Z ]{0,20}PRIVATE KEY-----(?:[^-]++|-(?!----))*+(?:-----END [A-Z ]{0,20}PRIVATE KEY-----)?",
        *(
            rf"(?<={quote})(?<={SECRET_ASSIGNMENT}.)(?:[^{quote}\\\n]++|\\.)++(?={quote})"
            for quote in "\"'"
        ),
        rf"""(?<=[=:>] {{0,3}})(?<={SECRET_ASSIGNMENT})(?=[^\s"'=>]\S{{3}})(?:(?!{VALUE_END})\S)++""",
        r"""(?<=["'])(?<=[=:>] {0,3}.)[^\s"']{6,}+(?=["'])""",
        r"(?<=:)(?<=://[^\s:/@]{0,40}:)[^\s@/]{4,}+(?=@)",
        r"(?<![\w+/.-])(?=[\w+/.-]{16})"
        rf"(?={ISSUER_PREFIXES}|[\w+/.-]*?(?:[0-9]|[a-z][A-Z]))"
        r"[\w+/.-]*[\w+/]={0,2}+(?![^\s\p{Punct}])",
    )
)
# Every candidate has or follows one of these, and most prose has none.
CANDIDATE_PREFILTER = "[-_0-9=:>]|[a-z][A-Z]|A(?:[KS]IA|Iza)"

# Words that are common in code, configuration and placeholders, and so unlikely in a generated secret.
DICTIONARY = tuple(
    """access account admin api app auth base build cache change class client code com config connect content create
    data default demo dev dummy email environ error event example fake false field file final form get handler here host
    html http index info insert item key lib list load local login mail main manager message model name net new none
    null number object option org page pass path placeholder port private project public read redacted replace report
    request required response result root sample secret self server service session set source string system table test
    text the this time todo token true type update url user usr value version view with word write www your""".split()
)
# Values that read as a call, an index, an attribute, a variable or a place, and values made of words alone.
CODE_LIKE_VALUE = r"^(?:[a-zA-Z_]{3,}+[(\[]|[a-z_]++\.[a-zA-Z_]|[(\[{<]|\$[({]|\$[A-Z_]++$|%[(s]|[~.]{0,2}/[a-z.]|[a-z]++://)"
WORDS_ONLY_VALUE = r"^(?:[-_. ]*+(?:\p{Lu}?\p{Ll}{2,}+|\p{Lu}{2,}+))++$"
# Paths of samples, of settings, and of generated files.
SAMPLE_PATH = r"(?i)(?<![a-z])(?:tests?|specs?|fixtures?|examples?|samples?|mocks?|docs?)(?![a-z])"
SETTINGS_PATH = (
    r"(?i)config|settings|credential|secret|\.(?:env|ini|pem|properties|toml|ya?ml)\b"
)
GENERATED_PATH = r"(?i)[.-]lock\b|\.sum$|\.min\.|\.map$"


@dataclass(frozen=True)
class SecretModel:
    """The forest as SQL, and the dictionary that its features were computed with."""

    forest_sql: str
    dictionary: tuple[str, ...] = DICTIONARY


def train_secret_model(
    findings: DataFrame,
    max_examples: int = MAX_EXAMPLES,
    n_trees: int = 16,
    depth: int = 10,
    dictionary: Sequence[str] = DICTIONARY,
) -> SecretModel:
    """Fit the forest on at most ``max_examples`` findings: ``path``, ``before``, ``value``, ``after``, ``is_secret``.

    ``scan_secrets`` gives findings in this form with ``with_evidence``. Those without a value or a label are left out,
    repeated ones count once, and both labels must occur.
    """
    evidence = "path", "before", "value", "after"
    labelled = (
        findings.select(*evidence, "is_secret")
        .dropna(subset=["value", "is_secret"])
        .distinct()
    )
    examples = labelled.select(
        deterministic_uniform(*evidence).alias("draw"),
        _extract_features(struct(*evidence), col("path"), dictionary).alias("features"),
        col("is_secret").cast("double").alias("label"),
    )
    return SecretModel(
        fit_forest(sample_training_set(examples, max_examples), n_trees, depth),
        tuple(dictionary),
    )


def scan_secrets(
    docs: DataFrame,
    model: SecretModel,
    path: str | None = None,
    min_score: float = 0.5,
    with_evidence: bool = False,
) -> DataFrame:
    """Add ``secrets``: the ``start`` and ``end`` in code points and the ``score`` of each secret, in text order.

    ``path`` names the column that says where a text comes from; without it, or where it is null, the path is empty. A
    null or empty text has no secrets. The secrets themselves are only repeated ``with_evidence``, as ``value``,
    ``before`` and ``after``.

    A text of any length is scanned whole, with U+FFFD for bytes that are not UTF-8. Repeated rows all stay, a column
    ``secrets`` is replaced, and no rows give no rows. Nothing is shuffled.
    """
    fields = (
        ("start", "end", "score", "value", "before", "after")
        if with_evidence
        else ("start", "end", "score")
    )
    secrets = transform(
        _score_and_filter_candidates(model, min_score),
        lambda found: struct(*(found[f].alias(f) for f in fields)),
    )
    kept = [col("row")[name].alias(name) for name in docs.drop("secrets").columns]
    return _with_candidates(docs, model, path).select(*kept, secrets.alias("secrets"))


def redact_secrets(
    docs: DataFrame, model: SecretModel, path: str | None = None, min_score: float = 0.5
) -> DataFrame:
    """The documents with ``[SECRET]`` in their ``text`` for all that ``scan_secrets`` finds. Null stays null."""
    redacted = redact(
        make_valid_utf8("row.text"),
        _score_and_filter_candidates(model, min_score),
        lambda _: lit(REDACTION),
    )
    columns = (
        (redacted if name == "text" else col("row")[name]).alias(name)
        for name in docs.columns
    )
    return _with_candidates(docs, model, path).select(*columns)


def find_candidate_spans(text: Column) -> Column:
    """All that the forest would be asked about in a text: ``start``, ``end``, ``value``, ``before`` and ``after``."""
    return when(
        text.rlike(CANDIDATE_PREFILTER),
        with_context(text, find_matches(text, CANDIDATE)),
    ).otherwise(array())


def _with_candidates(
    docs: DataFrame, model: SecretModel, path: str | None
) -> DataFrame:
    spans = find_candidate_spans(sanitize_text())
    origin = col(path) if path else lit("")
    candidates = transform(
        spans,
        lambda span: span.withField(
            "features", _extract_features(span, origin, model.dictionary)
        ),
    )
    return docs.select(struct("*").alias("row"), candidates.alias("candidates"))


def _score_and_filter_candidates(model: SecretModel, min_score: float) -> Column:
    scored = zip_with(
        "candidates",
        score_candidates("candidates", model.forest_sql),
        lambda own, p: own.withField("score", p),
    )
    return F.filter(scored, lambda candidate: candidate["score"] >= min_score)


def _extract_features(
    candidate: Column, path: Column, dictionary: Sequence[str]
) -> Column:
    value = candidate["value"]
    before = candidate["before"]
    after = candidate["after"]
    words = "|".join(
        rf"\Q{word.lower()}\E" for word in sorted(dictionary, key=len, reverse=True)
    )

    def share(count: Column) -> Column:
        return try_divide(count, length(value))

    def follows(names: str) -> Column:
        return before.rlike(rf"(?i)(?:{names})(?:\W+is)?[ \t\"'\]=:>,]*\z")

    size = [length(value), F.size(array_distinct(split(value, "")))]
    transitions = [
        share(count_matches(value, "[a-z]+|[A-Z]+|[0-9]+|[^a-zA-Z0-9]+")),
        share(count_matches(value, "[a-zA-Z](?=[0-9])|[0-9](?=[a-zA-Z])")),
        share(count_matches(value, "[a-z](?=[A-Z])")),
        share(count_matches(value, r"(.)(?=\1{3})")),
        share(count_matches(value, "[0-9]")),
        share(count_matches(value, "[-._/]")),
        value.rlike("^[0-9a-fA-F-]++$"),
        value.rlike(f"^(?:{ISSUER_PREFIXES})"),
        value.rlike(CODE_LIKE_VALUE),
        value.rlike(WORDS_ONLY_VALUE),
        value.contains(" "),
    ]
    dictionary_coverage = 1 - share(length(regexp_replace(lower(value), words, "")))
    place = [
        path.rlike(pattern) for pattern in (SAMPLE_PATH, SETTINGS_PATH, GENERATED_PATH)
    ]
    in_url_password = before.rlike(r"://[^\s/]*:\z") & after.startswith("@")
    neighbours = [
        *(follows(names) for names in (KEY_WORDS, PASSWORD_WORDS, DIGEST_WORDS)),
        follows(f"{KEY_WORDS}|{PASSWORD_WORDS}")
        | in_url_password
        | value.rlike(f"^(?:{ISSUER_PREFIXES})"),
        before.rlike(r"""[=:]\s*["']?\z"""),
        before.rlike(r"""["']\z""") & after.rlike("""^["']"""),
        in_url_password,
    ]
    return feature_array(
        [*size, *transitions, dictionary_coverage, *place, *neighbours]
    )
