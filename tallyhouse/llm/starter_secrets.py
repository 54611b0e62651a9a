"""Labelled findings for bootstrapping the secret scanner until a team has its own reviewed findings.

All data is synthetic: values are random characters in well-known credential formats.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, inline, lit

from tallyhouse.llm.secret_scan import find_candidate_spans
from tallyhouse.llm.starter_texts import ORDINARY_TEXTS
from tallyhouse.llm.templates import render_templates, value_for_family
from tallyhouse.sources.scratch import materialize

PROSE = (
    "",
    "<l6> <l3> <l7> ",
    "<U1><l4> <l2> <l8>. ",
    "<l5> <l9>, <l2> ",
    "<l7>.\n",
    "<U5> <U3>! ",
)
PROSE_AFTER = ("", "\n", " <l4> <l7> <l2>.", ". <U1><l5> <l3>", " <U4> <U6>")
QUOTE_AFTER = tuple(f'"{suffix}' for suffix in (*PROSE_AFTER, ",\n", ";\n", ")\n"))
PATHS = (
    "",
    "<l3><d1>",
    "<l8>",
    "src/<l6>.py",
    "app/<l5>/<l7>.js",
    "notes/<l6>.txt",
    "https://<l7>.org/<l5>",
    ".env",
    "config/<l6>.yml",
    "deploy/settings.json",
)
SAMPLE_PATHS = (
    "tests/test_<l6>.py",
    "spec/fixtures/<l5>.yml",
    "examples/<l7>.js",
    "docs/<l6>.md",
)
LOCK_PATHS = ("package-lock.json", "yarn.lock", "go.sum", "dist/<l5>.min.js")

KEY_NAMES = (
    "token",
    "api_key",
    "apiKey",
    "secret",
    "client_secret",
    "access_token",
    "auth",
    "credential",
    "key",
)
PASSWORD_NAMES = ("password", "db_password", "passwd", "pwd", "passphrase")
DIGEST_NAMES = (
    "commit",
    "sha1",
    "sha256",
    "md5",
    "checksum",
    "digest",
    "etag",
    "revision",
    "request_id",
    "uuid",
    "hash",
)
OTHER_NAMES = ("<l4>", "<l7>", "<l3>_<l5>", "name", "value", "title")

RANDOM_STRINGS = (
    "<h32>",
    "<h40>",
    "<h64>",
    "<H32>",
    "<H40>",
    "<m20>",
    "<m32>",
    "<m48>",
    "<C24>",
    "<b40>",
    "<b43>=",
    "<b22>==",
)
UUIDS = ("<h8>-<h4>-<h4>-<h4>-<h12>",)
ISSUER_TOKENS = (
    "AKIA<C16>",
    "ghp_<m36>",
    "glpat-<m20>",
    "xoxb-<d12>-<d12>-<m24>",
    "sk_live_<m24>",
    "sk-<m48>",
    "AIza<m35>",
    "AKIA<U16>",
    "ASIA<U8><C8>",
    "hf_<m34>",
    "npm_<m36>",
    "eyJ<m33>.eyJ<m60>.<m43>",
    "-----BEGIN PRIVATE KEY-----\n<b64>\n<b64>\n<b22>==\n-----END PRIVATE KEY-----",
)
# A random key can contain a short word by chance, which does not make it a placeholder.
TOKENS_CONTAINING_WORDS = (
    "AKIA<C6>KEY<C7>",
    "AKIA<C2>NET<C11>",
    "ASIA<C9>URL<C4>",
    "AKIA<C5>DATA<C7>",
    "ghp_<m20>lib<m13>",
)
PASSWORDS = (
    "<p10>",
    "<p14>",
    "<p20>",
    "<m12>",
    "<h16>",
    "<U1><l6><d2>!",
    "<l6><d3>",
    "<U1><l3><d1><l3>#<d4>",
)
PASSPHRASES = (
    "<l7> <l5> <l7> <l6>",
    "<U1><l4> <l3> <l6> <d2>!",
    "<l2> <l6> <l4> <l3> <l7>",
    "<l5>-<l6>-<l4>-<l7>",
)
SHORT_NAMES = (
    "<l1>",
    "<l3>",
    "<l3><d1>",
    "<U1><d2>",
    "<l5>-<l4>",
    "<l4>_<l6>",
    "<l5>.<l3>.<l6><U1><l5>",
    "{<l4>}:%s",
)
PLACEHOLDER_SECRETS = (
    "your_api_key_here",
    "YOUR-TOKEN-HERE",
    "changeme",
    "password",
    "example-secret-value",
    "xxxxxxxxxxxxxxxxxxxx",
    "XXXXXXXX",
    "********",
    "0000000000000000000000000000000000000000",
    "${API_TOKEN}",
    "$<U6>_<U4>",
    "{{<l6>_key}}",
    "os.environ.get",
    "config.database.password",
    "self.<l5>_token",
    "getAccessToken",
    "[SECRET]",
    "required",
    "AKIA<C9>EXAMPLE",
    "sk_test_xxxxxxxxxxxxxxxx",
    "ghp_XXXXXXXXXXXXXXXXXXXXXXXX",
    "dummy-token-<d3>",
    "placeholder",
    "None",
    "null",
    "True",
    "false",
)
ORDINARY_VALUES = (
    "<l7>",
    "<l12>",
    "<U1><l9>",
    "<U9>",
    "<l14><d2>",
    "<U1><l15><d4>",
    "<l5>.<d2>",
    "<l16>.<d2>",
    "<U16>.<d2>",
    "<l4><d1>.<l7>.com",
    "<U4><d1>.<U7>.COM",
    "<l5>.<l6>@<l6>.org",
    "www.<l8>.org/<l4>/<d4>/index.html",
    "<d8>",
    "<d16>",
    "<d19>",
    "<d4>-<d4>-<d4>-<d4>",
    "<d3>.<d3>.<d2>.<d3>",
    "20<d2>-0<n1>-1<d1>T1<d1>",
    "v<d1>.<d2>.<d1>",
    "getUserAccountName",
    "HttpRequestHandler<d1>",
    "<l5><U1><l6><U1><l5>",
    "<l6>_<l5>_<l4>_v<d1>",
    "<U5>_<U4>_<U5>_<d2>",
    "/usr/local/lib/<l6><d1>.<d2>",
    "<l6>-<l5>-<d1>.<d2>.<d1>.tar.gz",
    "report_20<d2>_final_<l4>.pdf",
)
LONG_RUNS = (
    "<d90>",
    "<d300>",
    "<l150><d1>",
    "<l1>." * 150 + "<d1>",
    "<l6>/" * 30 + "<d4>",
    "<l4>-" * 40 + "<d2>",
)


def generate_starter_findings(
    spark: SparkSession, n_rows: int = 8000, n_texts: int = 3000
) -> DataFrame:
    """Generate synthetic findings with ``path``, ``before``, ``value``, ``after`` and ``is_secret``.

    The result contains the false positives matched by the scanner's pattern in ``n_texts`` ordinary texts, followed by
    ``n_rows`` secrets and hard negatives.
    """
    credential_names = (*KEY_NAMES, *PASSWORD_NAMES)
    non_secret_names = (*DIGEST_NAMES, *OTHER_NAMES)
    families = [
        (
            PATHS,
            _build_quoted_prefixes(KEY_NAMES),
            (*RANDOM_STRINGS, *UUIDS),
            QUOTE_AFTER,
            True,
        ),
        (
            PATHS,
            (*_build_unquoted_prefixes(KEY_NAMES), "Authorization: Bearer "),
            (*RANDOM_STRINGS, *ISSUER_TOKENS),
            PROSE_AFTER,
            True,
        ),
        (PATHS, _build_quoted_prefixes(PASSWORD_NAMES), PASSPHRASES, QUOTE_AFTER, True),
        (
            (*PATHS, *SAMPLE_PATHS),
            _build_quoted_prefixes((*KEY_NAMES, *OTHER_NAMES)),
            ISSUER_TOKENS,
            QUOTE_AFTER,
            True,
        ),
        (
            (*PATHS, *SAMPLE_PATHS),
            PROSE,
            (*ISSUER_TOKENS, *TOKENS_CONTAINING_WORDS),
            PROSE_AFTER,
            True,
        ),
        (PATHS, _build_quoted_prefixes(PASSWORD_NAMES), PASSWORDS, QUOTE_AFTER, True),
        (PATHS, _build_unquoted_prefixes(PASSWORD_NAMES), PASSWORDS, PROSE_AFTER, True),
        (
            PATHS,
            ("postgres://<l5>:", "url = https://<l7>:"),
            ("<m10>", "<m16>", "<l6><d3>"),
            ("@<l6>.net/<l4>",),
            True,
        ),
        (
            PATHS,
            _build_quoted_prefixes(credential_names),
            PLACEHOLDER_SECRETS,
            QUOTE_AFTER,
            False,
        ),
        (
            PATHS,
            (*_build_unquoted_prefixes(credential_names), *PROSE * 20),
            PLACEHOLDER_SECRETS,
            (*PROSE_AFTER, "(<l4>)"),
            False,
        ),
        (
            SAMPLE_PATHS,
            _build_quoted_prefixes(PASSWORD_NAMES),
            (*PLACEHOLDER_SECRETS, "<l6><d3>", "test<d4>"),
            QUOTE_AFTER,
            False,
        ),
        (
            PATHS,
            _build_quoted_prefixes(non_secret_names),
            (*RANDOM_STRINGS, *UUIDS),
            QUOTE_AFTER,
            False,
        ),
        (
            PATHS,
            _build_unquoted_prefixes(DIGEST_NAMES),
            (*RANDOM_STRINGS, *UUIDS),
            PROSE_AFTER,
            False,
        ),
        (
            LOCK_PATHS,
            _build_quoted_prefixes(non_secret_names),
            (*RANDOM_STRINGS, "sha512-<b86>=="),
            QUOTE_AFTER,
            False,
        ),
        (
            PATHS,
            PROSE,
            ("<h32>", "<h40>", "<h64>", "<H32>", *UUIDS),
            PROSE_AFTER,
            False,
        ),
        (PATHS, ("data:image/png;base64,",), ("<b60>", "<b198>=="), QUOTE_AFTER, False),
        (PATHS, PROSE, LONG_RUNS, PROSE_AFTER, False),
        (
            PATHS,
            _build_quoted_prefixes(non_secret_names),
            (*ORDINARY_VALUES, *UUIDS),
            QUOTE_AFTER,
            False,
        ),
        (
            PATHS,
            _build_quoted_prefixes(KEY_NAMES),
            (*ORDINARY_VALUES[:4], *SHORT_NAMES, *PASSPHRASES),
            QUOTE_AFTER,
            False,
        ),
        (
            PATHS,
            _build_unquoted_prefixes((*non_secret_names, *KEY_NAMES)),
            ORDINARY_VALUES,
            PROSE_AFTER,
            False,
        ),
        (
            PATHS,
            (*PROSE, "<l6>.<d2>@"),
            ORDINARY_VALUES,
            (*PROSE_AFTER, "@<l5>.org"),
            False,
        ),
    ]
    *column_templates, labels = zip(*families)
    columns = [
        render_templates(templates, name)
        for templates, name in zip(
            column_templates, ("path", "before", "value", "after")
        )
    ]
    texts = materialize(
        spark.range(n_texts).select(
            render_templates([PATHS], "path"),
            render_templates([ORDINARY_TEXTS], "text"),
        )
    )
    false_positives = texts.select(
        "path", inline(find_candidate_spans(col("text")))
    ).select("path", "before", "value", "after")
    labelled = spark.range(n_rows).select(*columns, value_for_family(labels, "boolean"))
    return false_positives.withColumn("is_secret", lit(False)).union(labelled)


def _build_quoted_prefixes(names: tuple[str, ...]) -> list[str]:
    return _build_prefixes(names, ('{} = "', '{}="', '"{}": "', '{}: "'))


def _build_unquoted_prefixes(names: tuple[str, ...]) -> list[str]:
    return _build_prefixes(names, ("{}=", "{} = ", "{}: ", "{} ", "{} is "))


def _build_prefixes(names: tuple[str, ...], formats: tuple[str, ...]) -> list[str]:
    case_variants = [
        variant
        for name in names
        for variant in (name, name.upper().replace("<L", "<U"))
    ]
    return [
        f"<l5> <l3> {fmt.format(variant)}"
        for variant in case_variants
        for fmt in formats
    ]
