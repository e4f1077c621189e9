"""Test record normalization on known examples, and on random text against brute force."""

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import soundex

from samefirm.columns import NORMALIZED_FIELDS
from samefirm.functions import word_lists
from samefirm.functions.phonetics import metaphone_batch
from samefirm.operators.records import normalize_records, rewrite_terms
from tests import made_up
from tests.brute_force import text
from tests.compare import assert_rows

RAW_SCHEMA = "business_name string, business_address string, country string"

# All names and addresses here, including the malformed ones, are synthetic test data.
NAME_EXAMPLES = [
    ("Ulm's Bar-B-Q & Grill", "name_canon", "ulm s bar b q and grill"),
    ("Ａﬁ™ A+ Café #2", "name_canon", "afitm a+ café #2"),
    ("ΟΔΟΣ İ", "name_canon", "οδος i\u0307"),
    ("Ulm Pvt. Ltd.", "name_canon", "ulm private limited"),
    (
        "Ulm PvtLtd Corp Inc",
        "name_canon",
        "ulm private limited corporation incorporated",
    ),
    ("Farm Co-op +Co", "name_canon", "farm company op +company"),
    ("Ulm Company Limited", "name_core", "ulm"),
    ("Ulm Co Ltd", "name_core", "ulm"),
    ("Ulm Company Ltd", "name_core", "ulm company"),
    ("Ulm Ltd Ltd Ltd", "name_core", "ulm ltd"),
    ("Ulm & Co.", "name_core", "ulm and"),
    ("Ulm L.L.C.", "name_core", "ulm l l c"),
    ("Limited", "name_core", ""),
    ("Taco", "name_core", "taco"),
    ("zeta b mill alpha oak", "sorted_key", "alpha mill oak"),
    ("🌿 🌿🌿 \ufffd\ufffd", "sorted_key", "\ufffd\ufffd 🌿🌿"),
    ("a b", "sorted_key", ""),
    ("Philton Filtun", "phonetic_key", "FLTN FLTN"),
    ("Aerwick Aadhar Çelik Ignored", "phonetic_key", "ERWK THR KLK"),
    ("24 philton", "phonetic_key", " FLTN"),
    ("24 365", "phonetic_key", ""),
    (None, "match_text", ""),
]
ADDRESS_EXAMPLES = [
    ("5 St. Marks Ave, Ulm, FL", "US", "addr_norm", "5 street marks avenue ulm floor"),
    ("PO Box, P.O. Box", "", "addr_norm", "post office box p o box"),
    ("3rd Ind. Est.", "", "addr_norm", "3rd industrial estate"),
    ("12 Oak Ct, Ulm, TX 73301-0001", "US", "postal_code", "73301"),
    ("12 Oak Ct, Ulm, TX 73301-0001", "US", "state", "CT"),
    ("10400 Mill Road, Ulm, OK 74103", "America", "postal_code", "10400"),
    ("Ulm, Maharashtra 411 001", "India", "postal_code", None),
    ("Ulm ४११००१", "IN", "postal_code", "४११००१"),
    ("Goalpara, Assam", "India", "state", "goa"),
    ("1234 Rue, 07500 Ulm, TX", "FR", "postal_code", "07500"),
    ("1234 Rue, 07500 Ulm, TX", "FR", "state", None),
    ("123 Quay 1234567 2000", "Peru", "postal_code", "2000"),
    ("", " usa ", "country_norm", "united states"),
    ("", "Bharat", "country_norm", "india"),
    ("", "U.S.A.", "country_norm", "u s a"),
    ("", "-", "country_norm", "__unknown__"),
    (None, None, "country_norm", "__unknown__"),
]

TEXT_FRAGMENTS = [
    *word_lists.LEGAL_SUFFIXES,
    *word_lists.ADDRESS_ABBREVIATIONS,
    *"goa Assam tx In ın 1234 56789 012345 ४११००१ philton".split(),
    *"        &.,-'\\_+\u0301\t\n\x1c\x85\xa0 \u200bΣİßﬁＣ™𠀀🌿²",
]
edge_case_texts = st.none() | st.lists(st.sampled_from(TEXT_FRAGMENTS), max_size=9).map(
    "".join
)
edge_case_records = st.tuples(
    edge_case_texts, edge_case_texts, st.sampled_from(["US", "in", "FR", "Peru", None])
)


def test_normalizes_known_examples(spark):
    examples = [(name, "", "", *rest) for name, *rest in NAME_EXAMPLES]
    examples += [("", *example) for example in ADDRESS_EXAMPLES]
    df = spark.createDataFrame(examples, f"{RAW_SCHEMA}, field string, expected string")
    rows = normalize_records(df).collect()
    assert [row[row.field] for row in rows] == [row.expected for row in rows]


@settings(max_examples=12, deadline=None, database=None)
@given(st.lists(edge_case_records, min_size=60, max_size=60))
def test_normalization_matches_brute_force(spark, records):
    expected = [
        map(text.normalized_fields(*raw).get, NORMALIZED_FIELDS) for raw in records
    ]
    assert_rows(normalize_records(spark.createDataFrame(records, RAW_SCHEMA)), expected)


@settings(max_examples=2000, deadline=None, database=None)
@given(st.text("aeioubcdghkmnpqstvwxyzrç1", max_size=7))
def test_metaphone_matches_brute_force(word):
    assert metaphone_batch(pa.array([word])).to_pylist() == [text.metaphone(word)]


def test_supports_custom_input_column_names(spark):
    df = spark.createDataFrame(
        [(7, "Ulm Co", "1 Oak Rd", "usa")], ["key", "n", "a", "c"]
    )
    row = normalize_records(df, "n", "a", "c").first()
    assert (row.key, row.country_norm) == (7, "united states")
    assert row.match_text == "ulm company 1 oak road"


def test_supports_custom_phonetic_encoder(spark):
    df = spark.createDataFrame([("Robert Ltd", "", "")], RAW_SCHEMA)
    assert normalize_records(df, sounds=soundex).first().phonetic_key == "R163"


@pytest.mark.parametrize("rules_per_pass", [2, 1000])
def test_rewrite_rules_apply_in_order_across_passes(spark, rules_per_pass):
    expected = {
        "the m s a+ $hop": "a plus $1 \\ shop",
        "svcs svc svcsx": "services services svcsx",
        "dairy co": "dairy dairy Co-op",
        "𠀀co co co": "𠀀co Co-op Co-op",
        "m s": "",
    }
    rules_df = spark.createDataFrame(
        made_up.TERM_RULES, ["rule_no", "term", "replacement"]
    )
    df = spark.createDataFrame([(name, name) for name in expected], ["before", "name"])
    assert_rows(rewrite_terms(df, "name", rules_df, rules_per_pass), expected.items())
