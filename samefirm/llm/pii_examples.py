"""Synthetic sentences used as the default training data for the PII detector.

Each format appears with and without a preceding cue word, alongside similar-looking numbers as hard
negatives. Embedding the values in corpus phrases also captures how often the corpus contains
spurious cues. Prefer labelled text from the corpus itself when it is available.
"""

import random
import re
import string
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import inline, regexp_extract, xxhash64

from samefirm.functions.literals import literal
from samefirm.llm.documents import text_or_empty
from samefirm.workspace import materialize

# Template placeholders: # is a digit, N a digit from 2 to 9, X a hex digit and W a word.
# A trailing ! is a valid Luhn check digit, and a trailing ? is an invalid one.
_CARD_FORMATS = (
    "4############",
    "3#############",
    "3### ###### ####",
    "3###-######-####",
)
_CARD_FORMATS += (
    "N##############",
    "4### #### #### ###",
    "5###-####-####-###",
    "4###.####.####.###",
)

# Formats that are PII unless preceded by a negative cue.
DISTINCTIVE_FORMATS = {
    "email": (
        *(
            "W [at] W [dot] com",
            "W.W(at)W.org",
            "W at W dot net",
            "W @ W.com",
            "W[at]W(dot)de",
        ),
        *(
            "W [AT] W [DOT] COM",
            "W (At) W.fr",
            "W.W at W dot org",
            "W @ W.W.edu",
            "W@W dot io",
        ),
    ),
    "ip": (
        *(
            "2XXX:XXX:XXXX:XX:XXXX:XXXX:XXX:XXXX",
            "2001:db8::XXXX:XXX",
            "fe80::XXXX:XXXX:XXX:XXXX",
        ),
        *(
            "2XXX:XXXX:XXXX:XXXX:XXXX:XXXX:XXXX:XXXX",
            "2XXX:XXXX::X",
            "fdXX:XXXX:X:X:X:X:XXX:X",
        ),
    ),
    "card": tuple(f"{card}!" for card in _CARD_FORMATS),
    "phone": (
        *(
            "(N##) N##-####",
            "N##-N##-####",
            "N##.N##.####",
            "0N-##-##-##-##",
            "0N# #### ####",
        ),
        *(
            "(N##)N##-####",
            "(0N#) #### ####",
            "N## N##-####",
            "0N-##-##-##-##",
            "0N##-###-####",
        ),
    ),
}
# Formats that are PII only when preceded by a cue word.
AMBIGUOUS_FORMATS = {
    "card": tuple(f"{card}?" for card in _CARD_FORMATS),
    "phone": ("N#########", "N##-####", "N## ### ###", "0N##/#######", "0N#########"),
}
# Formats that are never PII.
NON_PII_FORMATS = (
    *(
        "20##-0N-1#",
        "1#.0N.19##",
        "0N/1#/20##",
        "20##-0N-2# 1#:3#:4#",
        "1#:2#:5#",
        "19##-20##",
    ),
    *(
        "978-#-###-#####-#",
        "N.N##.N###.##",
        "9##.#.##.###",
        "N.#########",
        "$N######",
        "N ### ###",
    ),
    *(
        "# ## # ### ## #",
        "XXXXXXXXXXXXXXXXXXXXXXXXXXXXXXXXXXXXXXXX",
        "a#########b",
        "add::face",
    ),
    *("W at W dot W", "W @ N.##", "######################", "N######", "N#######"),
    *(
        "XX:XX:XX:XX:XX:XX",
        "XX:XX:XX:XX:XX:XX:XX:XX",
        "0#:2#:5#:1#",
        "N:1#:3#",
        "W at W dot W W",
    ),
    *(
        "1############",
        "1###############",
        "N#00000000000",
        "N#00000000",
        "N######### bytes",
    ),
    *("N## ### ### euros", "N############## yen", "N### #### #### ms", "N######### km"),
    *(
        "N######## times",
        "N######### USD",
        "N### ### ### EUR",
        "N###000000",
        "N#0000000",
    ),
    *("N############### N###############", "1##.##.1##.## N###############"),
    *(
        f"{number} " * count + number
        for number in ("#", "##", "#.##")
        for count in (7, 11, 24)
    ),
)
# Formats matched by deterministic rules; the model must learn to reject other generators' matches on them.
CERTAIN_FORMATS = {
    "email": ("W.W@W.com",),
    "ip": ("1##.1##.1##.1##", "1##.##.#.1##", "##.1##.##.##", "#.##.1##.##"),
    "phone": ("+1 (N##) N##-####", "+N# ## #### ####"),
}
CUE_PREFIXES = {
    "email": ("Mail", "write to", "contact:"),
    "ip": ("login from", "Host", "IP address"),
    "card": ("card number", "Paid with Visa", "Karte:"),
    "phone": ("Call", "phone:", "Tel.", "my mobile is"),
}
NON_PII_PREFIXES = (
    "Order",
    "invoice no.",
    "serial",
    "tracking number",
    "ref:",
    "ticket",
    "ID",
)

_SPANS_SCHEMA = "array<struct<kind: string, start: long, end: long>>"
_SCHEMA = f"array<struct<text: string, spans: {_SPANS_SCHEMA}, family: string>>"
_FOUR_WORD_PATTERN = r"(?<!\p{L})\p{L}{1,20}+(?: \p{L}{1,20}+){3}"


def generate_examples_from_documents(
    documents: DataFrame, max_phrases: int = 2_000
) -> DataFrame:
    """Run :func:`generate_synthetic_examples` with phrases sampled from up to ``max_phrases`` documents."""
    hashed = documents.select(
        text_or_empty().alias("text"), xxhash64("doc_id").alias("draw")
    )
    phrases = hashed.select(
        "draw", regexp_extract("text", _FOUR_WORD_PATTERN, 0).alias("phrase")
    )
    sample = phrases.orderBy("draw", "phrase").limit(max_phrases).collect()
    return generate_synthetic_examples(
        documents.sparkSession, phrases=[row[1] for row in sample if row[1]]
    )


def generate_synthetic_examples(
    spark: SparkSession,
    per_format: int = 30,
    seed: int = 0,
    phrases: Sequence[str] = (),
) -> DataFrame:
    """Generate ``per_format`` rows per format and context: ``text``, ``spans`` and ``family`` (the format).

    The text around each value is sampled from ``phrases``, or randomly generated if none are given.
    """
    cases = [
        (None, template, ("W", "W", *NON_PII_PREFIXES, *CUE_PREFIXES["phone"]))
        for template in NON_PII_FORMATS
    ]
    for kind, cues in CUE_PREFIXES.items():
        for template in DISTINCTIVE_FORMATS[kind] + CERTAIN_FORMATS.get(kind, ()):
            cases += [(kind, template, cues), (kind, template, ("W",))]
        for template in AMBIGUOUS_FORMATS.get(kind, ()):
            cases += [
                (kind, template, cues),
                (None, template, ("W",)),
                (None, template, NON_PII_PREFIXES),
            ]
    cases += [
        (None, template, NON_PII_PREFIXES) for template in DISTINCTIVE_FORMATS["phone"]
    ]

    rng, rows = random.Random(seed), []
    for kind, template, cues in cases * per_format:
        cue = rng.choice(cues)
        value = _fill_template(template, rng)
        left_context, right_context = (
            rng.choice(phrases or [_fill_template("W W", rng)]) for _ in range(2)
        )
        prefix = f"{left_context} " if cue == "W" else f"{left_context}. {cue} "
        span = {"kind": kind, "start": len(prefix), "end": len(prefix) + len(value)}
        text = (
            prefix
            + value
            + rng.choice(
                (f" {right_context}", f". {right_context}", f", {right_context}", "")
            )
        )
        rows.append({"text": text, "spans": [span] if kind else [], "family": template})
    return materialize(
        spark.range(0, 1, 1, 1).select(inline(literal(rows, _SCHEMA))), "pii-examples"
    )


def _fill_template(template: str, rng: random.Random) -> str:
    alphabets = {"#": string.digits, "N": string.digits[2:], "X": string.hexdigits[:16]}

    def fill_placeholder(placeholder: re.Match) -> str:
        if placeholder[0] == "W":
            return "".join(rng.choices(string.ascii_lowercase, k=rng.randint(3, 8)))
        return rng.choice(alphabets[placeholder[0]])

    value = re.sub("[#NXW]", fill_placeholder, template)
    if value.endswith(("!", "?")):
        digits = map(int, reversed(re.findall("[0-9]", value)))
        luhn_sum = sum(
            sum(divmod(digit * (2 - i % 2), 10)) for i, digit in enumerate(digits)
        )
        error = rng.randint(1, 9) if value.endswith("?") else 0
        return f"{value[:-1]}{(error - luhn_sum) % 10}"
    return value
