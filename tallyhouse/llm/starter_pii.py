"""Annotated sentences for bootstrapping the PII model until a team has its own annotated data.

All data is synthetic: values are random characters in common formats.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, concat, length, struct

from tallyhouse.llm.starter_texts import CHANGE_LOGS, ORDINARY_TEXTS
from tallyhouse.llm.templates import render_templates, value_for_family

PROSE = (
    "",
    "<l6> <l3> <l7> ",
    "<U1><l4> <l2> <l8>. ",
    "<l5> <l9>, <l2> ",
    "<l7>.\n",
    "<U5> <U3>! ",
)
PROSE_AFTER = ("", "\n", " <l4> <l7> <l2>.", ". <U1><l5> <l3>", ", <l6>", " <U4> <U6>")
UNITS_AFTER = (" USD", " euros", " kg", " km", " bytes", " units", "%")

EMAILS = (
    "<l5> at <l7> dot com",
    "<l4>.<l6> [at] <l6> [dot] org",
    "<l6>(at)<l5>.net",
    "<l7>[at]<l4>[dot]co[dot]uk",
    "<l5> @ <l8>.com",
    "<l3>é<l4>@<l6>.fr",
    "<l2>ü<l3>.<d2>@<l4><d1>.<l7>.com",
    "<U5> AT <U6> DOT COM",
)
DEVICE_ADDRESSES = (
    "2<h3>:<h4>:<h4>:<h4>:<h4>:<h4>:<h4>:<h4>",
    "2<h3>:<h3>::<h4>:<h3>:<h4>",
    "fe80::<h4>:<h4>",
    "2<h3>:<h3>::<h1>",
    "<h2>:<h2>:<h2>:<h2>:<h2>:<h2>",
    "<H2>:<H2>:<H2>:<H2>:<H2>:<H2>",
)
UNAMBIGUOUS_PHONES = (
    "(<n1><d2>) <d3>-<d4>",
    "<n1><d2>-<d3>-<d4>",
    "<n1><d2>.<d3>.<d4>",
    "0<d2> <d4> <d4>",
    "(0<d2>) <d7>",
)
AMBIGUOUS_PHONES = (
    "<d10>",
    "0<d10>",
    "<d3>-<d4>",
    "<d3> <d3> <d4>",
    "0<d1> <d2> <d2> <d2> <d2>",
    "0<d3> <d6>",
)
UNAMBIGUOUS_ACCOUNTS = (
    "<d16>",
    "<d4> <d4> <d4> <d4>",
    "<d4>-<d4>-<d4>-<d4>",
    "<d4>.<d4>.<d4>.<d4>",
    "DE<d20>",
    "GB<d2> <U4> <d4> <d4> <d4> <d2>",
    "FR<d2> <d4> <d4> <d4> <d4> <d4> <d3>",
)
AMBIGUOUS_ACCOUNTS = ("<d13>", "<d14>", "<d15>", "<d18>")
CLEAR_IDS = ("<d3>-<d2>-<d4>",)
LOOSE_IDS = ("<d9>", "<d3> <d2> <d4>")
DATES = (
    "19<d2>-0<n1>-1<d1>",
    "20<d2>-11-2<d1>",
    "1<d1>/0<n1>/19<d2>",
    "<n1>.<n1>.20<d2>",
    "2<d1>.10.19<d2>",
)
OTHER_NUMBERS = (
    "<d7>",
    "<d8>",
    "<d12>",
    "<n1> <d3> <d3>",
    "<n2>.<d3>.<d3>",
    "<d1>.<d8>",
    "<d5>.<d2>",
    "19<d2>-20<d2>",
    "<d2> <d2> <d2> <d2>",
    "978-<d1>-<d4>-<d4>-<d1>",
    "<n1>.<d2>.<d4>.<d3>",
    "1<d1>:<d2>:<d2>",
    "<n1>:<d2>:<d2>",
    "::",
    "<l4> at <l7>.com",
    "<l9> at <l3>.<l6>.org",
    "<d1> 20<d2>-0<n1>-2<d1>",
    "<d1> 20<d2>-11-1<d1> 1<d1>:<d2>:<d2>",
)


def generate_starter_annotations(spark: SparkSession, n_rows: int = 8000) -> DataFrame:
    """Generate synthetic sentences as ``text``, each with its PII ``spans`` (``kind``, ``start``, ``end``), if any."""
    ambiguous_values = (
        *AMBIGUOUS_PHONES[:2],
        *AMBIGUOUS_ACCOUNTS,
        LOOSE_IDS[0],
        *DATES,
    )
    non_pii_prefixes = _build_cue_prefixes(
        "order",
        "invoice no.",
        "tracking number",
        "ISBN",
        "serial",
        "version",
        "ticket #",
        "published",
    )
    families = [
        (
            "email_variant",
            (*PROSE, *_build_cue_prefixes("write to", "email", "contact")),
            EMAILS,
            PROSE_AFTER,
        ),
        (
            "device_address",
            (*PROSE, *_build_cue_prefixes("address", "client", "MAC")),
            DEVICE_ADDRESSES,
            PROSE_AFTER,
        ),
        ("local_phone", PROSE, UNAMBIGUOUS_PHONES, PROSE_AFTER),
        (
            "local_phone",
            _build_cue_prefixes("call", "phone", "tel.", "mobile", "fax"),
            (*UNAMBIGUOUS_PHONES, *AMBIGUOUS_PHONES),
            PROSE_AFTER,
        ),
        ("account_number", PROSE, UNAMBIGUOUS_ACCOUNTS, PROSE_AFTER),
        (
            "account_number",
            _build_cue_prefixes("card", "account", "IBAN", "visa"),
            (*UNAMBIGUOUS_ACCOUNTS, *AMBIGUOUS_ACCOUNTS),
            PROSE_AFTER,
        ),
        ("national_id", PROSE, CLEAR_IDS, PROSE_AFTER),
        (
            "national_id",
            _build_cue_prefixes("SSN", "social security number", "passport"),
            (*CLEAR_IDS, *LOOSE_IDS),
            PROSE_AFTER,
        ),
        (
            "birth_date",
            _build_cue_prefixes("born", "born on", "date of birth", "DOB", "birthday"),
            DATES,
            PROSE_AFTER,
        ),
        (None, PROSE, ambiguous_values, PROSE_AFTER),
        (None, PROSE, OTHER_NUMBERS, PROSE_AFTER),
        (None, non_pii_prefixes, (*ambiguous_values, *OTHER_NUMBERS), PROSE_AFTER),
        (
            None,
            non_pii_prefixes,
            (*UNAMBIGUOUS_PHONES[1:3], *UNAMBIGUOUS_ACCOUNTS[:3], *CLEAR_IDS),
            PROSE_AFTER,
        ),
        (None, PROSE, (*ambiguous_values, UNAMBIGUOUS_ACCOUNTS[0]), UNITS_AFTER),
        (None, PROSE, CHANGE_LOGS, PROSE_AFTER),
        (None, PROSE, ORDINARY_TEXTS, PROSE_AFTER),
    ]
    kinds, *column_templates = zip(*families)
    columns = [
        render_templates(templates, name)
        for templates, name in zip(column_templates, ("before", "value", "after"))
    ]
    examples = spark.range(n_rows).select(
        value_for_family(kinds, "string").alias("kind"), *columns
    )
    span = struct(
        "kind",
        length("before").alias("start"),
        (length("before") + length("value")).alias("end"),
    )
    spans = F.filter(array(span), lambda candidate: candidate["kind"].isNotNull())
    return examples.select(
        concat("before", "value", "after").alias("text"), spans.alias("spans")
    )


def _build_cue_prefixes(*cues: str) -> list[str]:
    return [
        f"{context}{cue}{separator}"
        for cue in cues
        for context in ("", "<l5> <l3> ")
        for separator in (" ", ": ", " is ")
    ]
