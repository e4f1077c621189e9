"""Tests for custom phonetic encoders and similarity functions in the jobs that accept them."""

from functools import partial

import pytest
from samefirm.functions.measures import Named
from samefirm.functions.phonetics import soundex
from samefirm.functions.similarity import edit_similarity, token_jaccard
from samefirm.operators.resolver import Resolver
from samefirm.operators.word_search import WordSearch
from samefirm.sources.inputs import load_candidate_lists, load_truth
from tests.brute_force import text
from tests.brute_force.linkage import Linkage, join_ids
from tests.compare import assert_rows

SOUND_CODES = {"metaphone": text.metaphone, "soundex": text.soundex}
SIMILARITIES = {"jaro_winkler": text.jaro_winkler, "levenshtein": text.edit_similarity}
OWN = {
    "sounds": lambda words: soundex(words),
    "similarity": lambda a, b: edit_similarity(a, b),
}


@pytest.fixture(scope="module")
def recoded(data_dir):
    return Linkage(data_dir, "train", text.soundex, text.edit_similarity)


def assert_output_files(spark, linkage, candidates_dir, matches_dir):
    output_dfs = (
        load_candidate_lists(spark, f"{candidates_dir}/candidate_pairs"),
        load_truth(spark, f"{matches_dir}/matching_results"),
    )
    for df, pairs in zip(output_dfs, (linkage.candidates(), linkage.resolved)):
        assert_rows(
            df, [(key, join_ids(ids)) for key, ids in linkage.per_anchor(pairs).items()]
        )


def test_stored_settings_distinguish_similarity_and_search_configs():
    resolvers = [
        Resolver(),
        Resolver(similarity=edit_similarity),
        Resolver(similarity=token_jaccard),
        Resolver(similarity=Named("edit-1", OWN["similarity"])),
        Resolver(similarity=Named("edit-2", OWN["similarity"])),
        Resolver(approximate=True),
        Resolver(approximate=WordSearch(window=9)),
        Resolver(approximate=WordSearch(refinements=1)),
    ]
    assert len({resolver.settings() for resolver in resolvers}) == len(resolvers)
    recreated_resolver = Resolver(similarity=Named("edit-1", partial(edit_similarity)))
    assert recreated_resolver.settings() == resolvers[3].settings()
    for anonymous_fn in (OWN["similarity"], partial(edit_similarity)):
        with pytest.raises(ValueError, match="Named"):
            Resolver(similarity=anonymous_fn).settings()
