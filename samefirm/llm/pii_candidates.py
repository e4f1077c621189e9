"""Generate candidate PII spans with format and context features.

Generators favor recall and may produce overlapping spans. Their patterns use possessive quantifiers
and lookbehinds to run in linear time without stack growth, regardless of word or number length.
"""

from functools import reduce
from operator import or_
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrays_zip,
    col,
    concat,
    expr,
    inline,
    lead,
    left,
    length,
    lit,
    regexp_extract_all,
    regexp_replace,
    right,
    split,
    struct,
    transform,
    when,
)

KINDS = ("email", "ip", "card", "phone")
# Context window: the number of characters before and after a span to search for cue words.
CHARS_BEFORE = 32
CHARS_AFTER = 12

_OBFUSCATION_HINTS = ("[at]", "(at)", " dot ", "[dot]", "(dot)")
_CASES = (str.lower, str.upper, str.title)


class CandidateGenerator(NamedTuple):
    """A regex for one PII kind. Matches that satisfy the SQL predicate ``certain`` need no model.

    A text is searched only if it contains one of the ``hints``, or a digit if no hints are given.
    """

    kind: str
    pattern: str
    certain: str = "false"
    hints: tuple[str, ...] = ()


GENERATORS = (
    CandidateGenerator(
        "email",
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        certain="true",
        hints=("@",),
    ),
    CandidateGenerator(
        "ip",
        r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}",
        certain="forall(split(matched, '[.]'), part -> (try_cast(part AS int) <= 255) IS TRUE)",
    ),
    CandidateGenerator(
        "card",
        r"[0-9](?:[ -]?[0-9]){12,}+",
        certain="n_digits >= 16 AND passes_luhn = 1",
    ),
    CandidateGenerator(
        "phone", r"\+[0-9][ ().0-9-]+[0-9]", "n_digits BETWEEN 8 AND 15", hints=("+",)
    ),
    # Obfuscated email addresses, such as "ann [at] example [dot] org".
    CandidateGenerator(
        "email",
        r"(?i)(?<![\w.%+-])[\w.%+-]++(?: ?(?:[\[(]at[\])]|@) ?| at )[\w-]++"
        r"(?:(?: ?[\[(]dot[\])] ?| dot |\.)[\w-]++)++",
        hints=(
            " @",
            "@ ",
            *(case(hint) for hint in _OBFUSCATION_HINTS for case in _CASES),
        ),
    ),
    CandidateGenerator(
        "ip",
        r"(?<![\w:])(?:\p{XDigit}{0,4}:){2,7}\p{XDigit}{1,4}(?![\w:])",
        hints=(":",),
    ),
    # Card numbers in standard digit groups, even when followed by another number.
    CandidateGenerator(
        "card",
        r"(?<![0-9])[0-9]{4}([ .-]?)(?:[0-9]{4}\1[0-9]{4}\1[0-9]{4}|[0-9]{6}\1[0-9]{4,5})(?![0-9])",
    ),
    CandidateGenerator("phone", r"[+(]?[0-9](?:[ ()./-]{0,2}[0-9]){6,}+"),
)

# Whole-word cues before a span that indicate each PII kind. Negative cues indicate a non-PII number.
CUES = {
    "email": "e?mail|write|contact|reach|courriel|correo",
    "ip": "ip|ipv6|host|address|client|login|server",
    "card": "cards?|visa|mastercard|amex|paid with|pay with|(kredit)?karte|carte|tarjeta",
    "phone": "(tele|télé)?phone|telefon|teléfono|call|tel|tél|mobile|cell|fax|contact|dial|handy"
    "|appelez|llame",
}
NEGATIVE_CUES = (
    "order|invoice|isbn|serial|version|build|ref|ticket|tracking|total|price|item|id"
)
# Unit suffixes that identify a number as a quantity.
UNITS = "usd|eur|gbp|jpy|inr|dollars|euros?|pounds|yen|rupees|bytes|bits|ms|seconds|km|kg|times"

_TOP_LEVEL_DOMAINS = "com|org|net|edu|gov|info|io|de|fr|es|uk"
_DATE_PATTERN = r"^((19|20)\d\d([./-])\d\d?\3\d\d?|\d\d?([./-])\d\d?\4(19|20)\d\d)\b"
_LUHN_SUM = """aggregate(sequence(1, length(digits)), 0, (total, n) -> total + int(
    substr(if(n % 2 = 1, '0123456789', '0246813579'), 1 + int(substr(digits, -n, 1)), 1)))"""
_CUE_WHEN_CLAUSES = " ".join(
    f"WHEN '{kind}' THEN lower(before) RLIKE r'\\b({words})\\b'"
    for kind, words in CUES.items()
)
# Format score for the span's kind: 2 if sufficient alone, 1 if a cue word is needed, otherwise 0.
_SHAPE = rf"""CASE kind
    WHEN 'email' THEN 2 * int(lower(matched) RLIKE r'\W({_TOP_LEVEL_DOMAINS})$')
    WHEN 'ip' THEN 2 * int(matched RLIKE r'^[23fF]\w{{3}}(.*::|(:\w+){{7}})')
    WHEN 'card' THEN int(digits RLIKE '^[2-9][0-9]{{13,18}}$') * (1 + passes_luhn)
    ELSE int(digits RLIKE '^[02-9]([0-9]{{6}}|[0-9]{{8,10}})$' AND n_chars > 7 AND is_date = 0
             AND matched NOT RLIKE r'\b[0-9]\b')
         * (1 + int(n_digits > 9 AND (n_groups = 3 OR n_groups = 5))) END"""

_NUMERIC_FEATURES = {
    "n_chars": "length(matched)",
    "n_digits": "length(digits)",
    "n_groups": "regexp_count(matched, '[0-9A-Za-z]+')",
    "passes_luhn": f"if(length(digits) BETWEEN 13 AND 19, {_LUHN_SUM} % 10 = 0, false)",
    "is_date": f"matched RLIKE r'{_DATE_PATTERN}'",
}
# The tree model sees the numeric features only via "shape", to avoid overfitting to specific formats.
FEATURES = {
    "generator": "generator",
    "shape": _SHAPE,
    "is_round": "endswith(digits, '00000')",
    "glued_left": r"before RLIKE r'[\w$#]\z'",
    "glued_right": r"after RLIKE r'^\w'",
    "has_unit": rf"lower(after) RLIKE r'^ ?({UNITS})\b'",
    "has_cue": f"CASE kind {_CUE_WHEN_CLAUSES} END",
    "has_counter_cue": rf"lower(before) RLIKE r'\b({NEGATIVE_CUES})\b'",
}


def generate_pii_candidates(texts: DataFrame) -> DataFrame:
    """Return one row per candidate from the ``key`` and ``text`` columns, with ``key``, ``kind``,
    code point offsets ``start`` and ``end``, ``is_certain`` and ``FEATURES``. Duplicate keys count once.

    Spark returns regex matches without their offsets, so the text is also split on the pattern
    and each offset is computed as the cumulative length of the preceding gaps and matches.
    """
    flagged_texts = texts.select(
        "key", "text", col("text").rlike("[0-9]").alias("has_digit")
    )
    segment_array = concat(
        *(_gaps_and_matches(*indexed) for indexed in enumerate(GENERATORS))
    )
    segments = (
        flagged_texts.select("key", inline(segment_array)).distinct().repartition("key")
    )

    segment_window = Window.partitionBy("key", "generator").orderBy("n")
    with_offsets = segments.withColumns(
        {
            "end": F.sum(col("gap") + length("matched")).over(segment_window),
            "after": lead("gap_opening").over(segment_window),
            "kind": lit([generator.kind for generator in GENERATORS])[col("generator")],
            "digits": regexp_replace("matched", "[^0-9]+", ""),
        }
    )
    candidates = with_offsets.where("matched IS NOT NULL").selectExpr(
        "key",
        "kind",
        "end - length(matched) AS start",
        "end",
        "matched",
        *(
            f"int({expression}) AS {name}"
            for name, expression in (_NUMERIC_FEATURES | FEATURES).items()
        ),
    )
    when_clauses = " ".join(
        f"WHEN {i} THEN {generator.certain}" for i, generator in enumerate(GENERATORS)
    )
    is_certain = expr(f"CASE generator {when_clauses} END")
    return candidates.withColumn("is_certain", is_certain).drop(
        "matched", *_NUMERIC_FEATURES
    )


def _gaps_and_matches(generator_id: int, generator: CandidateGenerator) -> Column:
    """Return an array with one struct per match and its preceding gap, plus one for the trailing gap."""
    text = col("text")
    pairs = arrays_zip(
        split(text, generator.pattern).alias("gap"),
        regexp_extract_all(text, lit(generator.pattern), 0).alias("matched"),
    )

    def build_segment(pair: Column, index: Column) -> Column:
        return struct(
            lit(generator_id).alias("generator"),
            index.alias("n"),
            pair["matched"].alias("matched"),
            length(pair["gap"]).alias("gap"),
            left(pair["gap"], lit(CHARS_AFTER)).alias("gap_opening"),
            right(pair["gap"], lit(CHARS_BEFORE)).alias("before"),
        )

    has_hint = reduce(
        or_, [text.contains(hint) for hint in generator.hints] or [col("has_digit")]
    )
    has_match = has_hint & text.rlike(generator.pattern)
    return when(has_match, transform(pairs, build_segment)).otherwise(array())
