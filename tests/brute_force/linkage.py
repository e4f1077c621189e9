"""In-memory reference implementation of record linkage using exhaustive pairwise comparison."""

import hashlib
import math
from collections import Counter, defaultdict
from functools import cache, cached_property
from itertools import combinations
from operator import attrgetter
from types import SimpleNamespace

import numpy as np
import pyarrow.parquet as pq

from samefirm.columns import FEATURES
from samefirm.functions.scores import RULE_WEIGHTS
from tests.brute_force import text


def read_table(data_dir, name):
    return pq.read_table(f"{data_dir}/{name}.parquet").to_pylist()


def grouped(items, key):
    groups = defaultdict(list)
    for item in items:
        groups[key(item)].append(item)
    return groups


def build_record(row, sounds=text.metaphone):
    """Build a record object holding a row's raw and normalized fields."""
    raw = tuple(
        row[field] or "" for field in ("business_name", "business_address", "country")
    )
    id_fields = {"entity_id": row["entity_id"], "source": row["entity_id"][:2]}
    fields = text.normalized_fields(*raw, sounds)
    return SimpleNamespace(
        **id_fields, raw=raw, change_id=row.get("change_id"), **fields
    )


def join_ids(ids):
    return ",".join(sorted(ids))


def parse_id_list(cell):
    return list(filter(None, map(str.strip, (cell or "").split(","))))


def sample_by_hash(ids, n, seed=42):
    return set(
        sorted(
            ids,
            key=lambda entity_id: hashlib.md5(f"{seed}:{entity_id}".encode()).digest(),
        )[:n]
    )


def rule_score(features, weights=RULE_WEIGHTS):
    z = sum(
        (weights[name] or 0) * (features.get(name, 1) or 0)
        for name in [*FEATURES, "bias"]
    )
    return (1 + math.tanh(z / 2)) / 2


def is_valid(change):
    return (
        (change["entity_id"] or "")[:3] in ("S2-", "S3-")
        and change["change_kind"] in ("upsert", "delete")
        and change["changed_at"] is not None
    )


def fit_tfidf(texts, max_grams=10_000, sizes=(2, 3, 4)):
    """Fit TF-IDF on one group of texts and return ``{gram: (doc frequency, total count, idf)}``."""
    doc_freq, total_counts = Counter(), Counter()
    for document in texts:
        counts = text.grams(document, sizes)
        doc_freq.update(counts.keys())
        total_counts.update(counts)
    vocabulary = sorted(
        (gram for gram in doc_freq if doc_freq[gram] > 1),
        key=lambda gram: (-total_counts[gram], gram),
    )
    return {
        gram: (
            doc_freq[gram],
            total_counts[gram],
            math.log((1 + len(texts)) / (1 + doc_freq[gram])) + 1,
        )
        for gram in vocabulary[:max_grams]
    }


def tfidf_vector(document, model):
    weights = {
        gram: count * model[gram][2]
        for gram, count in text.grams(document).items()
        if gram in model
    }
    norm = math.hypot(*weights.values())
    return {gram: weight / norm for gram, weight in weights.items()}


def cosine_matrix(left_texts, right_texts, model):
    gram_index = {gram: i for i, gram in enumerate(model)}

    def vectorize(texts):
        dense = np.zeros((len(texts), len(model)))
        for row, document in zip(dense, texts):
            vector = tfidf_vector(document, model)
            row[[gram_index[gram] for gram in vector]] = list(vector.values())
        return dense

    return vectorize(left_texts) @ vectorize(right_texts).T


def components(nodes, edges):
    """Map each node to the set of nodes in its connected component."""
    members = {node: {node} for node in nodes}
    for a, b in edges:
        small, large = sorted((members[a], members[b]), key=len)
        if small is not large:
            large |= small
            members.update(dict.fromkeys(small, large))
    return members


def duplicate_groups(pool):
    """Map each record id to the set of ids in its duplicate group."""

    def any_field_matches(a, b, *fields):
        return any(
            getattr(a, field) and getattr(a, field) == getattr(b, field)
            for field in fields
        )

    edges = [
        (a.entity_id, b.entity_id)
        for location_field in ("addr_norm", "postal_code")
        for value, block in grouped(pool.values(), attrgetter(location_field)).items()
        if value
        for a, b in combinations(block, 2)
        if any_field_matches(a, b, "country_norm")
        and any_field_matches(a, b, "sorted_key", "phonetic_key")
    ]
    return components(pool, edges)


def greedy_crosswalk(scores):
    crosswalk, assigned = [], set()
    for anchor, candidate in sorted(
        scores, key=lambda pair: (-round(scores[pair], 9), pair)
    ):
        endpoints = {(anchor, candidate[:2]), candidate}
        if not endpoints & assigned:
            assigned |= endpoints
            crosswalk.append(
                (anchor, candidate, candidate[:2], scores[anchor, candidate])
            )
    return crosswalk


class Linkage:
    """Reference results for one family of sources. Pairs are ``(anchor id, pool id)`` tuples."""

    def __init__(
        self, data_dir, family, sounds=text.metaphone, similarity=text.jaro_winkler
    ):
        self.data_dir = data_dir
        self.family = family
        self.similarity = similarity
        self.rows = [
            row for n in (1, 2, 3) for row in self.table(f"{family}_source{n}")
        ]
        self.records = {
            row["entity_id"]: build_record(row, sounds) for row in self.rows
        }
        self.anchors = {
            key: record for key, record in self.records.items() if record.source == "S1"
        }
        self.pool = {
            key: record for key, record in self.records.items() if record.source != "S1"
        }
        self.features = cache(
            lambda pair: self.compare(self.anchors[pair[0]], self.pool[pair[1]])
        )

    def table(self, name):
        return read_table(self.data_dir, name)

    def _id_sets(self, name):
        ids_by_anchor = defaultdict(set)
        for row in self.table(name):
            anchor, cell = row.values()
            ids_by_anchor[anchor].update(parse_id_list(cell))
        return dict(ids_by_anchor)

    @cached_property
    def truth(self):
        return self._id_sets("train_ground_truth")

    @cached_property
    def true_pairs(self):
        return {
            (anchor, pool_id) for anchor, ids in self.truth.items() for pool_id in ids
        }

    @cached_property
    def proposed(self):
        return self._id_sets("proposed_candidates")

    @cached_property
    def usable(self):
        return [
            (anchor, pool_id)
            for anchor in self.proposed.keys() & self.anchors.keys()
            for pool_id in self.proposed[anchor]
            if pool_id in self.pool
            and self.pool[pool_id].country_norm == self.anchors[anchor].country_norm
        ]

    @cached_property
    def _pool_groups(self):
        sorted_records = [self.pool[key] for key in sorted(self.pool)]
        return grouped(
            sorted_records, lambda record: (record.country_norm, record.source)
        )

    @cached_property
    def models(self):
        groups = self._pool_groups.items()
        return {
            group: fit_tfidf([record.match_text for record in members])
            for group, members in groups
        }

    @cached_property
    def _nearest_twenty(self):
        anchors_by_country = grouped(
            self.anchors.values(), lambda record: record.country_norm
        )
        nearest = {}
        for (country, source), members in self._pool_groups.items():
            texts = (
                [record.match_text for record in side]
                for side in (anchors_by_country[country], members)
            )
            cosines = cosine_matrix(*texts, self.models[country, source])
            for anchor, row in zip(anchors_by_country[country], cosines):
                for rank, i in enumerate(
                    np.argsort(-row.round(9), kind="stable")[:20], 1
                ):
                    nearest[anchor.entity_id, members[i].entity_id] = rank, float(
                        row[i]
                    )
        return nearest

    def neighbours(self, top_k=10):
        """Return ``{pair: (rank, cosine)}`` for the ``top_k`` neighbours per anchor and source."""
        return {
            pair: neighbour
            for pair, neighbour in self._nearest_twenty.items()
            if neighbour[0] <= top_k
        }

    def key_pairs(self, *fields, pool=None):
        pairs = set()
        for field in fields or ("phonetic_key", "sorted_key"):
            records = (self.pool if pool is None else pool).values()
            blocks = grouped(
                records, lambda record: (record.country_norm, getattr(record, field))
            )
            for anchor in self.anchors.values():
                if key := getattr(anchor, field):
                    block = blocks[anchor.country_norm, key]
                    pairs.update(
                        (anchor.entity_id, record.entity_id) for record in block
                    )
        return pairs

    def candidates(self, top_k=10):
        return self.key_pairs() | self.neighbours(top_k).keys()

    def compare(self, a, b):
        def exact_match(field):
            x, y = getattr(a, field), getattr(b, field)
            return float(x == y) if x and y else None

        model = self.models.get((b.country_norm, b.source), {})
        u = tfidf_vector(a.match_text, model)
        v = tfidf_vector(b.match_text, model)
        return {
            "name_jw": self.similarity(a.name_core, b.name_core),
            "name_token_jaccard": text.jaccard(a.name_core, b.name_core),
            "addr_jw": self.similarity(a.addr_norm, b.addr_norm),
            "addr_token_jaccard": text.jaccard(a.addr_norm, b.addr_norm),
            "phonetic_match": exact_match("phonetic_key"),
            "sorted_key_match": exact_match("sorted_key"),
            "postal_match": exact_match("postal_code"),
            "state_match": exact_match("state"),
            "tfidf_cosine": math.fsum(
                u[gram] * v[gram] for gram in u.keys() & v.keys()
            ),
        }

    def score(self, pair, weights=RULE_WEIGHTS):
        return rule_score(self.features(pair), weights)

    def matches(self, pairs, threshold, weights=RULE_WEIGHTS):
        """Return ``{pair: score}`` for the pairs scoring at or above the threshold."""
        scores = {pair: self.score(pair, weights) for pair in pairs}
        return {
            pair: score
            for pair, score in scores.items()
            if round(score, 9) >= threshold
        }

    @cached_property
    def resolved(self):
        return self.matches(self.candidates(), 0.55)

    def per_anchor(self, pairs):
        """Return ``{anchor id: set of pool ids}`` for every anchor."""
        by_anchor = grouped(pairs, lambda pair: pair[0])
        return {
            anchor: {pool_id for _, pool_id in by_anchor[anchor]}
            for anchor in self.anchors
        }

    def pair_rows(self, pairs):
        """Return the pairs, plus a row with an empty pool id for each unpaired anchor."""
        return [
            (anchor, pool_id)
            for anchor, ids in self.per_anchor(pairs).items()
            for pool_id in ids or [""]
        ]

    def result_rows(self, candidates, matches):
        candidate_ids = self.per_anchor(candidates)
        matched_ids = self.per_anchor(matches)
        return [
            (anchor, len(candidate_ids[anchor]), join_ids(matched_ids[anchor]))
            for anchor in self.anchors
        ]

    def split(self, pairs):
        """Split the pairs by anchor into training and validation sets."""
        anchors = {anchor for anchor, _ in pairs}
        validation_anchors = sample_by_hash(anchors, (len(anchors) + 4) // 5)
        splits = grouped(pairs, lambda pair: pair[0] in validation_anchors)
        return splits[False], splits[True]

    @cached_property
    def valid_changes(self):
        return list(
            {
                c["change_id"]: c for c in self.table("pool_changes") if is_valid(c)
            }.values()
        )

    @cached_property
    def after_changes(self):
        """A new ``Linkage`` for this family with valid changes applied to its pool, oldest first."""
        updated = Linkage(self.data_dir, self.family)
        for change in sorted(
            self.valid_changes, key=lambda c: (c["changed_at"], c["change_id"])
        ):
            updated.pool[change["entity_id"]] = build_record(change)
            if change["change_kind"] == "delete":
                del updated.pool[change["entity_id"]]
        return updated

    def matches_of_changed_records(self):
        """Match the latest upserts by blocking key, using the initial pool's n-gram weights."""
        pool = self.after_changes.pool
        changed = {
            key: record for key, record in pool.items() if record.change_id is not None
        }
        scored = [
            (
                a,
                b,
                changed[b].change_id,
                rule_score(self.compare(self.anchors[a], changed[b])),
            )
            for a, b in self.key_pairs(pool=changed)
        ]
        return [row for row in scored if round(row[-1], 9) >= 0.55]
