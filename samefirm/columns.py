"""Column names and schemas shared across the library.

An *anchor* is a record from source 1. The *pool* is the union of sources 2 and 3. A *pair* consists
of an anchor and one pool record, its *candidate*.
"""

ANCHOR_SOURCE = "S1"
POOL_SOURCES = ("S2", "S3")
UNKNOWN_COUNTRY = "__unknown__"

ID = "entity_id"
SOURCE = "source"
COUNTRY = "country_norm"
TEXT = "match_text"
# Grouping key for pool records that share an n-gram model.
GROUP = [COUNTRY, SOURCE]

ANCHOR = "source1_entity_id"
CANDIDATE = "candidate_entity_id"
PAIR = [ANCHOR, CANDIDATE]
SCORE = "match_score"
LABEL = "label"

CANDIDATE_LIST = "candidate_entity_ids"
MATCH_LIST = "matched_entity_ids"
ADDED_LIST = "added_entity_ids"
REMOVED_LIST = "removed_entity_ids"

RAW_FIELDS = ["business_name", "business_address", "country"]
RECORD_COLUMNS = [ID, *RAW_FIELDS]
NORMALIZED_FIELDS = [
    COUNTRY,
    "name_core",
    "name_canon",
    "addr_norm",
    "sorted_key",
    "phonetic_key",
    "postal_code",
    "state",
    TEXT,
]

FEATURES = [
    "name_jw",
    "name_token_jaccard",
    "addr_jw",
    "addr_token_jaccard",
    "phonetic_match",
    "sorted_key_match",
    "postal_match",
    "state_match",
    "tfidf_cosine",
]

# Scores and cosine similarities equal to this many decimal places rank as ties.
RANK_DECIMALS = 9
