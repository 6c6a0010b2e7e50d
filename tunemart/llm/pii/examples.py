"""Synthetic PII training data for unlabelled corpora. All values are randomly generated."""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# Character set for each format placeholder. All other characters are literals.
_PLACEHOLDER_ALPHABETS = {
    "#": string.digits,
    "?": string.ascii_lowercase,
    "^": string.ascii_uppercase,
    "%": string.digits + "abcdef",
    "&": string.digits + "ABCDEF",
    "*": string.digits + string.ascii_letters,
}
_NEUTRAL_CONTEXTS = ("", "it is ", "see ", "and ", "as follows:\n", "(", '"')
_TEXT_PREFIXES = (
    "",
    "Hello. ",
    "Line one.\n",
    "They said that ",
    "In 2019, ",
    "Note - ",
)
_TEXT_SUFFIXES = (
    "",
    ".",
    " and so on.",
    ", thanks.",
    "\nNext line.",
    '" was given.',
    ") here.",
    "!",
)

_CARD_FORMATS = (
    "#" * 16,
    "#### #### #### ####",
    "####-####-####-####",
    "####.####.####.####",
    "#" * 15,
)
_PHONE_FORMATS = (
    "(###) ###-####",
    "###-###-####",
    "###.###.####",
    "0## #### ####",
    "0# ## ## ## ##",
)
_DIGEST_FORMATS = ("%" * 32, "%" * 40, "%" * 64, "&" * 32, "&" * 40)

# Each entry is (PII kind or None for a hard negative, value formats, preceding contexts).
_EXAMPLE_TEMPLATES = (
    (
        "email",
        ("?????.??##@????.???", "??????@?????.??.??"),
        (*_NEUTRAL_CONTEXTS, "email "),
    ),
    (
        "email",
        (
            "????? [at] ?????? [dot] ???",
            "????.???(at)?????.??",
            "?????? at ????? dot ???",
        ),
        (*_NEUTRAL_CONTEXTS, "contact ", "write to "),
    ),
    ("ip", ("1##.##.1##.#", "##.#.##.1##"), (*_NEUTRAL_CONTEXTS, "IP ", "login from ")),
    (
        "ip",
        ("2%%%:%%%:%%%%::%%:%%%%", ":".join(["%%%%"] * 8)),
        (*_NEUTRAL_CONTEXTS, "client "),
    ),
    ("card", _CARD_FORMATS, (*_NEUTRAL_CONTEXTS, "card number ", "Visa: ", "account ")),
    ("phone", ("+# (###) ###-####", "+## ## ########"), (*_NEUTRAL_CONTEXTS, "call ")),
    ("phone", _PHONE_FORMATS, (*_NEUTRAL_CONTEXTS, "phone: ", "Tel. ", "call me on ")),
    (
        "phone",
        ("#" * 10, "###-####", "0###/######"),
        ("phone: ", "mobile ", "fax ", "call "),
    ),
    ("national_id", ("###-##-####",), (*_NEUTRAL_CONTEXTS, "SSN ")),
    ("national_id", ("#" * 9, "### ## ####"), ("SSN: ", "social security no. ")),
    (
        "iban",
        ("^^## #### #### #### #### ##", "^^##^^^^" + "#" * 14),
        (*_NEUTRAL_CONTEXTS, "IBAN "),
    ),
    (
        "secret",
        (*_DIGEST_FORMATS, "*" * 28 + "#"),
        ('token = "', "API_KEY=", "password: ", "Bearer "),
    ),
    ("secret", ("???_" + "*" * 35 + "#", "??-#" + "*" * 40), _NEUTRAL_CONTEXTS),
    (
        None,
        ("20##-0#-1#", "1#.0#.20##", "19##-20##", "20##-0#-1# 1#:3#:0#"),
        _NEUTRAL_CONTEXTS,
    ),
    (
        None,
        ("1#:4#:2#", "##", "####", "#.#", "##.#.#####.###", "### ### ###"),
        _NEUTRAL_CONTEXTS,
    ),
    (
        None,
        ("#" * 7, "#" * 8, "#" * 9, "#" * 10, "1" + "#" * 12, "#####.##"),
        _NEUTRAL_CONTEXTS,
    ),
    (
        None,
        ("#." + "#" * 15, "##." + "#" * 6, "## ## ## ## ## ## ## ##"),
        _NEUTRAL_CONTEXTS,
    ),
    (None, ("## ### ###", "#" * 10, "###.###.###"), ("$", "€ ", "#", "a total of ")),
    (
        None,
        (*_CARD_FORMATS, "###-###-####", "###-##-####"),
        ("order ", "tracking no. ", "serial: "),
    ),
    (None, ("978-#-##-######-#", "978" + "#" * 10), (*_NEUTRAL_CONTEXTS, "ISBN ")),
    (None, ("^^##^^^^####", "^^######^^##"), (*_NEUTRAL_CONTEXTS, "part ")),
    (None, _DIGEST_FORMATS, (*_NEUTRAL_CONTEXTS, "commit ", "checksum: ", 'sha = "')),
    (
        None,
        ("???/20##/0#/?????-??????-????", "??????_?????_????_??#"),
        _NEUTRAL_CONTEXTS,
    ),
    (None, ("%%%%%%%%-%%%%-%%%%-%%%%-%%%%%%%%%%%%",), _NEUTRAL_CONTEXTS),
)


def generate_synthetic_annotations(
    spark: SparkSession, n_examples: int = 8000
) -> DataFrame:
    """Generate short texts with spans (kind, start, end), each with one PII or non-PII value."""

    def sample_option(options: Column, *salts: Column) -> Column:
        return options[F.pmod(F.xxhash64("id", *salts), F.size(options)).cast("int")]

    def fill_placeholder(symbol: Column, position: Column) -> Column:
        def sample_char(alphabet: str) -> Column:
            index = F.pmod(F.xxhash64("id", position), F.lit(len(alphabet))).cast("int")
            return F.substr(F.lit(alphabet), index + 1, F.lit(1))

        return F.coalesce(
            *(
                F.when(symbol == x, sample_char(y))
                for x, y in _PLACEHOLDER_ALPHABETS.items()
            ),
            symbol,
        )

    templates = F.array(
        *(
            F.struct(
                F.lit(kind).cast("string").alias("kind"),
                F.lit(list(formats)).alias("formats"),
                F.lit(list(contexts)).alias("lead_ins"),
            )
            for kind, formats, contexts in _EXAMPLE_TEMPLATES
        )
    )
    sampled_templates = spark.range(n_examples).select(
        "id", F.inline(F.array(sample_option(templates, F.lit("recipe"))))
    )
    symbols = F.split(sample_option(F.col("formats"), F.lit("format")), "")
    prefix = sample_option(F.lit(list(_TEXT_PREFIXES)), F.lit("opening"))
    parts = sampled_templates.select(
        "kind",
        F.concat(prefix, sample_option(F.col("lead_ins"), F.lit("lead-in"))).alias(
            "before"
        ),
        F.array_join(F.transform(symbols, fill_placeholder), "").alias("value"),
        sample_option(F.lit(list(_TEXT_SUFFIXES)), F.lit("ending")).alias("after"),
    )
    start = F.length("before")
    span = F.struct(
        "kind", start.alias("start"), (start + F.length("value")).alias("end")
    )
    return parts.select(
        F.concat("before", "value", "after").alias("text"),
        F.filter(F.array(span), lambda x: x["kind"].isNotNull()).alias("spans"),
    )
