"""Small test corpora. All texts, languages and insults are synthetic."""

import random

import pyarrow as pa
from hypothesis import strategies as st
from pyspark.sql.functions import lit

DOCUMENT_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "text": pa.string(),
        "lang": pa.string(),
        "source": pa.string(),
    }
)
SYLLABLES = {
    "aa": ["th", "er", "on", "ing", "wh", "ly", "ed", "sh"],
    "bb": ["sch", "ü", "keit", "pf", "ung", "ß", "ei", "zu"],
    "cc": ["да", "ни", "ко", "ра", "ель", "ще", "мы", "ц"],
}
# Names that the operators use for their intermediate columns.
CONFLICTING_COLUMNS = (
    *(
        "key",
        "block",
        "digest",
        "node",
        "root",
        "size",
        "score",
        "spans",
        "ids",
        "kept",
        "start",
    ),
    *(
        "text_hash",
        "document",
        "n_tokens",
        "epoch",
        "weight",
        "toxic",
        "found",
        "result",
        "place",
    ),
)
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n\x0b\x0c\r ",
    "x",
    "\x00 \x1c\x85\xa0 \u2003\u3000\n\n  a \xa0 b  ",
    "It's 'tis don't, WE'LL.'s ,. 12,345.6 a.b,c",
    "ΟΔΟΣ İstanbul e\u0301 \u0301x ﬁ Straße 한국어 日本語 です 😀👍🏽 \ufeffa",
    "a<|endoftext|>b <|startoftext|> <|ENDOFTEXT|>  <|endoftext|>.",
]
_FRAGMENTS = [
    *" \n\t\x85\xa0\u1680\u2003\u3000\x1c.,'asS1é\u0301Σ",
    "'ll",
    "<|endoftext|>",
]
# Generates texts with many token boundaries.
TEXT_STRATEGY = st.lists(
    st.sampled_from(_FRAGMENTS) | st.text(max_size=2), max_size=25
).map("".join)


def words(n, seed, lang="aa"):
    """Generate ``n`` random words in the given language."""
    rng = random.Random(seed)
    return [
        "".join(rng.choices(SYLLABLES[lang], k=rng.randint(1, 4))) for _ in range(n)
    ]


def generate_text(n, seed, lang="aa"):
    return " ".join(words(n, seed, lang))


def create_documents_df(spark, rows):
    """Build a DataFrame from ``(doc_id, text[, lang[, source]])`` rows, plus conflicting columns."""
    table = pa.Table.from_pylist(
        [dict(zip(DOCUMENT_SCHEMA.names, row)) for row in rows], DOCUMENT_SCHEMA
    )
    extra_columns = {name: lit("extra") for name in CONFLICTING_COLUMNS}
    return spark.createDataFrame(table).withColumns(extra_columns)


def with_edge_case_rows(texts):
    """Assign ids to the texts and edge cases, then add duplicate rows, a duplicate id and null ids."""
    rows = list(enumerate([*texts, *EDGE_CASE_TEXTS]))
    return [
        *rows,
        rows[0],
        rows[0],
        (1, generate_text(30, "other")),
        (None, rows[2][1]),
        (None, "no id"),
    ]


def nulls_last_key(doc_id):
    """Return a sort key that orders null ids last."""
    return doc_id is None, doc_id or 0
