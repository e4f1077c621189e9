"""A small test dataset covering edge cases. All data, including malformed text, is synthetic."""

import random
from datetime import UTC, datetime, timedelta

import pyarrow as pa
import pyarrow.parquet as pq

from samefirm.functions.scores import WEIGHT_NAMES

TEXT = pa.string()
NUMBER = pa.int64()
TIME = pa.timestamp("us", "UTC")
FIELDS = {"business_name": TEXT, "business_address": TEXT, "country": TEXT}
SCHEMAS = {
    **{
        f"{family}_source{n}": {"entity_id": TEXT, **FIELDS}
        for family in ("train", "test")
        for n in (1, 2, 3)
    },
    "train_ground_truth": {"source1_entity_id": TEXT, "matched_entity_ids": TEXT},
    "proposed_candidates": {"source1_entity_id": TEXT, "candidate_entity_ids": TEXT},
    "source_file_lines": {
        "line_id": NUMBER,
        "file_name": TEXT,
        "line_no": NUMBER,
        "line_text": TEXT,
    },
    "pool_changes": {
        "change_id": NUMBER,
        "entity_id": TEXT,
        "change_kind": TEXT,
        **FIELDS,
        "changed_at": TIME,
        "received_at": TIME,
    },
    "term_rules": {"rule_no": NUMBER, "term": TEXT, "replacement": TEXT},
    "weight_profiles": {
        "profile_name": TEXT,
        **dict.fromkeys(WEIGHT_NAMES, pa.float64()),
    },
}

SYLLABLES = (
    "phil knor aer shaw thal cia wick dge ton gh quar xia mb wren vel zo".split()
)
BUSINESS_TYPES = [
    "Dairy",
    "Motors & Co.",
    "Textiles Pvt. Ltd.",
    "Svcs Inc",
    "Timber Company Limited",
]
ADDRESS_TEMPLATES = [
    (["US", "usa", "United  States"], "{number} {street} Rd, Ulmont, TX {postal}"),
    (["US", " America "], "{number} {street} Ct., Ste 4, Velby, FL"),
    (
        ["India", "IN", "Bharat"],
        "{number}, {street} Ind. Est., Nr Mkt, Goalpara, Assam 7{postal}",
    ),
    (["France", "fr"], "{number} Rue {street}, {postal} Mérlot"),
    (["Côte d'Ivoire", "CO\u0302TE D'IVOIRE"], "{street} Blvd {number}"),
]
CHAIN_NAME = "Quorvex Parcel Point"
EDGE_CASE_FIELDS = [
    (None, None, None),
    ("", "", ""),
    (None, None, "US"),
    (" \t", "-", "-"),
    ("Limited", "PO Box 3", "US"),
    ("24 365", "73301-0001", "US"),
    ("Ｕｌｍ ﬁsh™", "１２ Oak\u3000St,\nUlm\x1fny ７３３０１", "ＵＳ"),
    ("İLM ΟΔΟΣ Co", "Straße\u0085ın 9", "us"),
    ("बहुमाल परिनतेरस", "पुणे ४११००१ Tamil Nadu", "India"),
    ("𠀀co cafe\u0331co +Co", "𠀀rd rd\u0331 _rd 🔧rd 𠀀12345 54321", "US"),
    ("The M/s A+ $hop 🌿", 'the "old" depot\\yard\u200b 2000', "Norway"),
    (
        "Longwind Freight",
        ", ".join(f"nr gate {n} of the depot" for n in range(150)),
        "US",
    ),
    ("a" * 700, "aa " * 300, "US"),
    ("Nul\x00Name", "5 Elm Dr", "U.S.A."),
]
HEADER = "entity_id\tbusiness_name\tbusiness_address\tcountry"
RAW_FILES = {
    "plain.tsv": [
        HEADER,
        "S1-1\tUlm Dairy\t1 Oak Rd\tUS",
        "S1-1\tUlm Dairy\t1 Oak Rd\tUS",
        'S1-2\t"Ulm ""Best""\tDairy"\t"NA"\t""',
        'S1-3\t5" Nails\\\t padded \tnull',
        "S1-4",
        "",
        "   ",
        "\t",
        "N/A\tNo Id\t\t",
        'S1-5\t"never closed\t\t',
        'S1-6\t"closed" early\t\t',
        'S1-7\t"doubled at the end""',
        "S1-8\tOne\tCell\tToo many\t",
        'S1-9\t"' + '""x' * 5000 + '"',
        HEADER,
    ],
    "reordered.tsv": [
        '\ufeffcountry\t"entity_id"\tstatus\tbusiness_address\tbusiness_name',
        "India\tS2-1\topen\t2 Mill Marg\tVel Motors",
        "India",
    ],
    "misnamed.tsv": [
        "entity_id\tname\tbusiness_address\tcountry",
        "S3-1\tA\tB\tC",
        '"',
        "",
    ],
    "doubled.tsv": [HEADER + "\tcountry", "S3-2\tA\tB\tC\tD"],
    "unclosed.tsv": [HEADER + '\t"note', "S3-3\tA\tB\tC"],
    "header only.tsv": [HEADER],
}
TERM_RULES = [
    (40, "svc", "services"),
    (30, "svcs", "svc"),
    (10, "m s", None),
    (15, "the  a+", "a plus"),
    (20, "$hop", "$1 \\ shop"),
    (50, "", "nothing"),
    (60, "dairy", "dairy dairy"),
    (70, "co", "Co-op"),
    (80, "Motors", "never"),
]
WEIGHT_PROFILES = {
    "unset": {},
    "names_only": {"name_jw": 5.0, "phonetic_match": 0.7, "bias": -4.4},
    "no_bias": {"postal_match": -1.0},
    "extreme": {"tfidf_cosine": 1e6, "bias": -5e5},
}


class _SourceFamily:
    """Records for three sources, with the ground-truth pool ids for each anchor."""

    def __init__(self, seed):
        self.rng = random.Random(seed)
        self.numbers = iter(self.rng.sample(range(1, 3000), 2000))
        self.rows = {1: [], 2: [], 3: []}
        self.truth = {}
        names = [f"{self.word()} {self.rng.choice(BUSINESS_TYPES)}" for _ in range(45)]
        for name in [*names, *names[:3] * 3, CHAIN_NAME, CHAIN_NAME]:
            self.add_business(self.variants(name))
        for fields in EDGE_CASE_FIELDS:
            self.add_business(lambda fields=fields: fields)
        for n in range(260):
            self.add(
                3,
                (
                    CHAIN_NAME,
                    f"{n % 240} {self.word()} St" if n % 9 else "1 Depot Way",
                    "US",
                ),
            )
        self.add(1, ("Lone Anchor", "1 Quay", "Peru"))
        self.add(1, ("Tiny Pool", "2 Quay", "Malta"))
        self.add(2, ("Tiny Pool", "2 Quay", "Malta"))
        self.add(3, ("Pool Only", "3 Quay", "Chile"))
        for source in (2, 3):
            self.rows[source] += self.rng.sample(self.rows[source], 8)

    def word(self):
        return "".join(self.rng.sample(SYLLABLES, 3)).title()

    def add(self, source, fields):
        self.rows[source].append((f"S{source}-{next(self.numbers)}", *fields))
        return self.rows[source][-1][0]

    def variants(self, name):
        rng = self.rng
        country_aliases, template = (
            ADDRESS_TEMPLATES[0]
            if name == CHAIN_NAME
            else rng.choice(ADDRESS_TEMPLATES)
        )
        postal = rng.randint(10000, 99999)
        address = template.format(
            number=rng.randint(1, 999), street=self.word(), postal=postal
        )
        names = [
            name,
            name.upper(),
            " ".join(reversed(name.split())),
            name.replace("o", "u"),
        ]
        addresses = [address, address, address.upper(), address[:14], None]
        countries = country_aliases * 9 + [None]
        return lambda: (rng.choice(names), rng.choice(addresses), rng.choice(countries))

    def add_business(self, make_variant):
        sources = self.rng.choice([[], [2], [2, 3], [2, 3], [2, 2, 3, 3]])
        self.truth[self.add(1, make_variant())] = [
            self.add(source, make_variant()) for source in sources
        ]

    def pool_ids(self):
        return [row[0] for row in self.rows[2] + self.rows[3]]


def _generate_id_lists(ids_by_anchor, rng):
    """Generate id-list rows with padding, duplicates, split lists, missing entries and unknown ids."""
    rows = [("S1-0", "S2-0"), ("s1-x", None)]
    for n, (anchor, ids) in enumerate(ids_by_anchor.items()):
        ids = ids + rng.choice(
            [[]] * 6 + [ids[:1], ["", "S3-0"], [anchor], ["s2-1", "S2 -1"]]
        )
        parts = (
            [ids[:1], ids[1:]] if n % 7 == 0 else [ids] * rng.choice([1] * 12 + [0, 2])
        )
        rows += [
            (anchor, rng.choice([",", " ,\u00a0", "\x1f,"]).join(p) or None)
            for p in parts
        ]
    return rows


def _generate_changes(family):
    rng = family.rng
    start = datetime(2025, 3, 1, tzinfo=UTC)
    ids = [*rng.sample(family.pool_ids()[:140], 40), "S2-9001", "S3-9002", "S3-9003"]
    payloads = [row[1:] for row in family.rows[1]]
    rows = []
    for change_id in rng.sample(range(1, 999), 120):
        event_time = start + timedelta(hours=rng.choice([0, 11, 23.99, 24, 50, 75]))
        delay = timedelta(seconds=rng.choice([-5, 1, 3600, 3600.000001, 500_000]))
        entity_id = rng.choice([*ids, *ids[:1] * 8, None, "S1-5", "77"])
        change_kind = rng.choice(["upsert"] * 20 + ["delete"] * 6 + ["UPSERT", None])
        changed_at = None if change_id % 23 == 0 else event_time
        rows.append(
            (
                change_id,
                entity_id,
                change_kind,
                *rng.choice(payloads),
                changed_at,
                event_time + delay,
            )
        )
    pre_epoch_time = datetime(1969, 12, 31, 23, tzinfo=UTC)
    pre_epoch_change = (
        1000,
        "S2-9004",
        "delete",
        None,
        None,
        None,
        pre_epoch_time,
        start,
    )
    return [*rows, *rng.sample(rows, 15), pre_epoch_change]


def generate_tables():
    """Generate the rows of every table in the dataset, keyed by table name."""
    labelled = _SourceFamily(1)
    unlabelled = _SourceFamily(2)
    rng, pool_ids = labelled.rng, labelled.pool_ids()
    ids_by_name = {}
    for entity_id, name, *_ in labelled.rows[2] + labelled.rows[3]:
        ids_by_name.setdefault(frozenset((name or "").lower().split()), []).append(
            entity_id
        )
    candidates = {
        anchor: labelled.truth.get(anchor, [])[rng.random() < 0.3 :]
        + rng.sample(pool_ids[:130], 6)
        + ids_by_name.get(frozenset((name or "").lower().split()), [])[1:]
        for anchor, name, *_ in labelled.rows[1]
    }
    ground_truth = _generate_id_lists(labelled.truth, rng) + [
        (labelled.rows[1][5][0], pool_ids[0])
    ]
    lines = [
        (name, n, text)
        for name, texts in RAW_FILES.items()
        for n, text in enumerate(texts, 1)
    ]
    lines.append(("headless.tsv", 2, "S3-4\tA\tB\tC"))
    return {
        **{f"train_source{n}": rows for n, rows in labelled.rows.items()},
        **{f"test_source{n}": rows for n, rows in unlabelled.rows.items()},
        "train_ground_truth": ground_truth,
        "proposed_candidates": _generate_id_lists(candidates, rng),
        "source_file_lines": [
            (n, *line) for n, line in enumerate(rng.sample(lines, len(lines)))
        ],
        "pool_changes": _generate_changes(unlabelled),
        "term_rules": TERM_RULES,
        "weight_profiles": [
            (name, *map(weights.get, WEIGHT_NAMES))
            for name, weights in WEIGHT_PROFILES.items()
        ],
    }


def write_table(path, table_name, rows):
    """Write ``rows`` to a single Parquet file using the schema of ``table_name``."""
    records = [dict(zip(SCHEMAS[table_name], row)) for row in rows]
    pq.write_table(pa.Table.from_pylist(records, pa.schema(SCHEMAS[table_name])), path)


def write_dataset(output_dir, **overrides):
    """Write the dataset and return its path. ``overrides`` maps table names to replacement rows."""
    for name, rows in (generate_tables() | overrides).items():
        write_table(output_dir / f"{name}.parquet", name, rows)
    return str(output_dir)
