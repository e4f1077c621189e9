"""Tests for learned blocking keys against a brute-force greedy selection over all keys."""

from itertools import combinations

from samefirm.plans import learned_blocking
from samefirm.queries.dataset import Dataset
from samefirm.sources.inputs import load_candidate_lists
from tests.brute_force.linkage import grouped, sample_by_hash
from tests.brute_force.measures import safe_divide
from tests.compare import assert_rows


def extract_key_parts(record):
    def get_longest_token(text):
        return min(text.split(), key=lambda token: (-len(token), token), default="")

    addr_tokens = record.addr_norm.split()
    fields = ("sorted_key", "phonetic_key", "addr_norm", "postal_code", "state")
    return {field: getattr(record, field) for field in fields} | {
        "name_start": record.name_core[:3],
        "name_word": get_longest_token(record.name_core),
        "addr_word": get_longest_token(record.addr_norm),
        "addr_start": " ".join(addr_tokens[:2]),
        "addr_number": next(
            (token for token in addr_tokens if set(token) <= set("0123456789")), ""
        ),
    }


def pairs_by_key(linkage):
    key_parts = {
        record_id: extract_key_parts(record)
        for record_id, record in linkage.records.items()
    }
    part_names = sorted(next(iter(key_parts.values())))
    pairs = {}
    for key_fields in [*combinations(part_names, 1), *combinations(part_names, 2)]:
        block_keys = {
            record_id: (record.country_norm, *map(key_parts[record_id].get, key_fields))
            for record_id, record in linkage.records.items()
        }
        blocks = grouped(linkage.pool, block_keys.get)
        eligible = (anchor for anchor in linkage.anchors if all(block_keys[anchor]))
        pairs["+".join(key_fields)] = {
            (anchor, pool_id)
            for anchor in eligible
            for pool_id in blocks[block_keys[anchor]]
        }
    return pairs


def greedy_steps(linkage, recall_target, pair_budget):
    holdout_ids = sample_by_hash(linkage.anchors, len(linkage.anchors) // 5)
    splits = linkage.anchors.keys() - holdout_ids, holdout_ids
    true_pairs = [
        {pair for pair in linkage.true_pairs if pair[0] in split} for split in splits
    ]
    pairs = pairs_by_key(linkage)
    costs = {key: sum(anchor in splits[0] for anchor, _ in pairs[key]) for key in pairs}
    eligible_keys = [key for key in pairs if costs[key] / len(splits[0]) <= pair_budget]
    candidates, steps = set(), []
    while len(candidates & true_pairs[0]) / len(true_pairs[0]) < recall_target:
        gains = {
            key: len(pairs[key] & true_pairs[0] - candidates) for key in eligible_keys
        }
        key = min(
            eligible_keys, key=lambda key: (-gains[key], costs[key], key), default=None
        )
        if not gains.get(key):
            break
        candidates |= pairs[key]
        recalls = (
            safe_divide(len(candidates & split), len(split)) for split in true_pairs
        )
        steps.append(
            (len(steps) + 1, key, costs[key], gains[key], len(candidates), *recalls)
        )
    return steps, candidates


def test_saved_keys_apply_to_unlabelled_sources(
    spark, dataset, labelled, unlabelled, tmp_path
):
    settings = {"recall_target": 0.6, "pair_budget": 2.5}
    args = dataset.sources, dataset.label_file, str(tmp_path)
    report = learned_blocking.learn_blocking_keys(spark, *args, **settings)
    steps, candidates = greedy_steps(labelled, *settings.values())
    assert_rows(report.table(), steps)
    assert report.meets_target == (steps[-1][-1] >= 0.6)
    candidates_path = f"{tmp_path}/candidate_pairs"
    assert_rows(
        load_candidate_lists(spark, candidates_path), labelled.pair_rows(candidates)
    )

    test_sources = Dataset(spark, dataset.data_dir, "test").sources
    pairs = pairs_by_key(unlabelled)
    learned_blocking.block_with_saved_keys(
        spark, test_sources, report.keys_path, str(tmp_path)
    )
    expected = unlabelled.pair_rows(set().union(*(pairs[step[1]] for step in steps)))
    assert_rows(load_candidate_lists(spark, candidates_path), expected)


def test_selects_no_keys_when_all_exceed_pair_budget(spark, dataset, tmp_path):
    args = dataset.sources, dataset.label_file, str(tmp_path)
    report = learned_blocking.learn_blocking_keys(spark, *args, pair_budget=0)
    assert report.table().isEmpty() and not report.meets_target
    assert learned_blocking.load_keys(spark, report.keys_path) == []
