"""Synthetic labelled sentences for training the PII classifier when no labels are available.

Each sentence embeds one random value in filler words: either PII in a format that the base
patterns miss, or a non-PII hard negative. No value is taken from real personal data.
"""

import re
import string
from collections.abc import Iterator
from random import Random

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from callyield.llm.pii_candidates import (
    KINDS,
    base_spans,
    extract_digits,
    mod_97,
    passes_luhn,
)
from callyield.llm.spans import ARROW_SPANS_TYPE, SPANS_TYPE

# Character set for each template placeholder; ~ expands to a random word.
PLACEHOLDER_CHARS = {"#": string.digits, "%": "23456789", "&": "0123456789abcdef"}
# Formats that are PII in any context:
UNAMBIGUOUS_TEMPLATES = {
    "email": (
        "~ [at] ~ [dot] com",
        "~(at)~.org",
        "~ at ~ dot net",
        "~.~ @ ~.de",
        "~é@~ü.fr",
    ),
    "ip": (
        "2001:db8:&&&&::&&&",
        "2001:0db8:&&&&:&&&&:&&&&:&&&&:&&&&:&&&&",
        "fe80::&&&&:&&:&&&&",
    ),
    "card": ("4###.####.####.####", "5###/####/####/####"),
    "phone": (
        "(%##) %##-####",
        "%##-%##-####",
        "1-%##-%##-####",
        "%##.%##.####",
        "0% ## ## ## ##",
    ),
    "national_id": ("###-##-####",),
    "iban": (
        "DE00 #### #### #### #### ##",
        "FR00#######################",
        "NL00BANK##########",
    ),
}
# Formats that are PII only when preceded by a context cue:
AMBIGUOUS_TEMPLATES = {
    "email": ("~ at ~.com",),
    "card": ("4############", "4### #### #### ####"),
    "phone": ("%##-####", "%#########", "0%# ########", "0%##/#######", "%## ### ###"),
    "national_id": ("#########", "### ## ####", "%# ### ### ###"),
}
# Hard negatives (dates, amounts, versions, times, product numbers and code):
NON_PII_TEMPLATES = (
    *(
        "20##-0#-1#",
        "1#.0#.20##",
        "0#/2#/19##",
        "20##-0#-1# 1#:3#:0#",
        "19##-20##",
        "1#:3#:0#",
    ),
    *(
        "% ### ###",
        "%#.###.###",
        "%#####.##",
        "0.#########",
        "%.#.#####.###",
        "(19##) ###-###",
    ),
    *(
        "978-#-##-######-#",
        "1#########",
        "1############",
        "%###############",
        "# # # ## ## ## #",
    ),
    *(
        "&&a#########f&&&",
        "&&c#######&&b&&&",
        "&&&&&&&&-####-4###-8###-&&&&&&&&&&&&",
        "~-###-####",
    ),
    *(
        "~ @ %.##",
        "~::~",
        "&&:&&:&&:&&:&&:&&",
        "~[::%]",
        "AB## #### #### ##",
        "XK##A#B#CD##E#FG",
    ),
    *("~ at ~.~", "%##.%##.%##.9##", "%####-####", "%#######"),
)
PII_CUES = {
    "email": ("email", "write to", "contact:", "mail me:"),
    "ip": ("from host", "IP", "address:"),
    "card": (
        "card",
        "credit card no.",
        "Visa:",
        "Kreditkarte",
        "my card number is",
        "tarjeta",
    ),
    "phone": (
        "call",
        "call me on",
        "Tel.:",
        "phone number is",
        "mobile",
        "téléphone",
        "Telefon",
    ),
    "national_id": (
        "SSN",
        "SSN:",
        "social security number",
        "tax id is",
        "passport no.",
    ),
    "iban": ("IBAN", "account:", "pay to"),
}
NON_PII_CUES = (
    "order",
    "invoice",
    "ISBN",
    "version",
    "total:",
    "ticket #",
    "serial",
    "$",
)


def generate_synthetic_examples(spark: SparkSession, count: int) -> DataFrame:
    """Generate ``count`` deterministic rows of ``text`` with ground-truth ``spans``."""

    def generate_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts, spans = zip(
                *(_generate_example(Random(seed)) for seed in batch["id"].to_pylist())
            )
            yield pa.record_batch(
                {"text": pa.array(texts), "spans": pa.array(spans, ARROW_SPANS_TYPE)}
            )

    return spark.range(count).mapInArrow(
        generate_batches, f"text string, spans {SPANS_TYPE}"
    )


def _generate_example(rng: Random) -> tuple[str, list[tuple]]:
    pii_templates = rng.choice((UNAMBIGUOUS_TEMPLATES, AMBIGUOUS_TEMPLATES, None))
    kind = pii_templates and rng.choice(list(pii_templates))
    value = _fill_template(
        rng.choice(pii_templates[kind] if pii_templates else NON_PII_TEMPLATES), rng
    )
    if any(base_spans(value)):
        return _generate_example(rng)
    has_pii_cue = bool(pii_templates) and rng.random() < 0.45
    if pii_templates is UNAMBIGUOUS_TEMPLATES:
        value = _with_check_digits(value, kind)
    if has_pii_cue:
        cue = rng.choice(PII_CUES[kind])
    elif pii_templates is not UNAMBIGUOUS_TEMPLATES and rng.random() < 0.4:
        cue = rng.choice(NON_PII_CUES)
    elif not pii_templates and not value.isdigit() and rng.random() < 0.2:
        cue = rng.choice(PII_CUES["phone"] + PII_CUES["card"])
    else:
        cue = _fill_template("~", rng)

    prefix = f"{_fill_template('~ ~ ~ ~', rng)} {cue}{'' if cue[-1] in '#$' else ' '}"
    text = (
        prefix
        + value
        + _fill_template(rng.choice((" ~ ~", ". ~", ", ~", "", "\n~")), rng)
    )
    if not has_pii_cue and pii_templates is not UNAMBIGUOUS_TEMPLATES:
        return text, []
    return text, [(len(prefix), KINDS.index(kind), len(prefix) + len(value), kind)]


def _fill_template(template: str, rng: Random) -> str:
    def expand_placeholder(match: re.Match) -> str:
        if match[0] == "~":
            return "".join(rng.choices(string.ascii_lowercase, k=rng.randint(2, 9)))
        return rng.choice(PLACEHOLDER_CHARS[match[0]])

    return re.sub("[#%&~]", expand_placeholder, template)


def _with_check_digits(value: str, kind: str) -> str:
    if kind == "card":
        candidates = (value[:-1] + digit for digit in string.digits)
        return next(
            number for number in candidates if passes_luhn(extract_digits(number))
        )
    if kind == "iban":
        return f"{value[:2]}{98 - mod_97(value.replace(' ', '')):02d}{value[4:]}"
    return value
