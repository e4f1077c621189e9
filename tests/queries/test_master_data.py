"""Tests for the golden record table against a brute-force reference."""

from collections import Counter

from samefirm.queries import matching
from tests.brute_force.linkage import components
from tests.compare import assert_rows


def test_golden_records(run, labelled):
    def select_most_frequent(members, field, raw_index):
        counts = Counter(
            getattr(record, field) for record in members if getattr(record, field)
        )
        max_count = max(counts.values(), default=None)
        top_records = [
            record for record in members if counts[getattr(record, field)] == max_count
        ]
        choices = [
            (record.raw[raw_index], record.entity_id, len(counts))
            for record in top_records
        ]
        return next(iter(choices), (None, None, 0))

    clusters = components(labelled.records, labelled.matches(labelled.usable, 0.5))
    expected = []
    for ids in {tuple(sorted(ids)) for ids in clusters.values()}:
        members = [labelled.records[key] for key in ids]
        name = select_most_frequent(members, "name_canon", 0)
        address = select_most_frequent(members, "addr_norm", 1)
        values, source_ids, n_values = zip(name, address)
        sizes = len(ids), sum(key in labelled.anchors for key in ids)
        expected.append(
            (ids[0], members[0].country_norm, *values, *source_ids, *sizes, *n_values)
        )
    assert_rows(run(matching.golden_records), expected)
