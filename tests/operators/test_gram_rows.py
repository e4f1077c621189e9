"""Check that exploding many records into n-grams keeps the output batches small."""

import pyarrow as pa

from samefirm.operators import tfidf
from tests.brute_force import text


def test_explode_ngrams_yields_small_batches():
    texts = [
        f"made up bakery number {n} on a long and winding road" for n in range(20_000)
    ]
    records = pa.record_batch(
        {"entity_id": list(map(str, range(20_000))), "match_text": texts}
    )
    batch_sizes = [
        (len(batch), batch.nbytes)
        for batch in tfidf._explode_ngrams(tfidf.NGRAM_SIZES, [records])
    ]
    n_rows, n_bytes = zip(*batch_sizes)
    assert sum(n_rows) == sum(
        len(text.grams(match_text, tfidf.NGRAM_SIZES)) for match_text in texts
    )
    assert max(n_bytes) < 10_000_000
