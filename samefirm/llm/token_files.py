"""Read and write a tokenized corpus as compact binary files, ordered by ``doc_id``.

Token ids are replaced by their corpus frequency rank, most frequent first, so that most encode to
one byte with :mod:`samefirm.llm.varbyte`. Directory layout:

    ranking/          Parquet: ``rank``, ``token_id`` and ``count``
    part-*.tokens     pages of consecutive documents; file names sort in corpus order
    manifest/         Parquet, written last: ``file``, ``start``, ``n_documents`` and ``n_tokens``

Tasks open token files through Arrow's file systems. Each attempt writes to a unique temporary file
and renames it on completion, so executor loss never leaves a partial file in the manifest.
"""

import json
import uuid
from collections.abc import Callable, Iterable, Iterator
from itertools import chain, groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import asc_nulls_last, monotonically_increasing_id, xxhash64
from tokenizers import Tokenizer

from samefirm.filesystem import open_in_task, qualify_path
from samefirm.functions.batches import rebatch_by_size
from samefirm.functions.ragged import Ragged
from samefirm.llm.documents import (
    select_id_and_text,
    partition_count,
    staged,
    text_udf,
    with_copy_numbers,
    with_prefix_sum,
)
from samefirm.llm.pieces import (
    ENCODING_SLICE_BYTES,
    PieceEncoder,
    added_tokens_are_split_safe,
    cached_encoder,
    read_tokenizer_definition,
)
from samefirm.llm.varbyte import pack_page, read_pages
from samefirm.llm.words import as_binary, as_bytes, as_lists, is_run_start
from samefirm.workspace import materialize

TEXT_BYTES_PER_FILE = 24_000_000
_PAGE_BYTES = 1_000_000


def write_tokens(
    documents: DataFrame,
    path: str,
    tokenizer_file: str,
    eos_token_id: int,
    text_bytes_per_file: int = TEXT_BYTES_PER_FILE,
) -> None:
    """Tokenize each text in full, append ``eos_token_id`` and write the corpus to a new ``path``.

    Requires a byte-level tokenizer from the ``tokenizers`` library. Null or empty text yields only
    the EOS token. Every row is written, ordered by id (nulls last) and then by text hash.
    ``path`` must be shared by all executors; without a scheme it is on Spark's default file system.
    """
    spark = documents.sparkSession
    definition = read_tokenizer_definition(tokenizer_file)
    path = qualify_path(spark, path)
    added_ids = (token["id"] for token in definition["added_tokens"])
    vocab_size = 1 + max(
        eos_token_id, *definition["model"]["vocab"].values(), *added_ids
    )
    id_dtype = np.min_scalar_type(vocab_size)
    encode = cached_encoder(spark, _make_encoder_loader(definition))

    def encode_with_eos(texts: pa.Array) -> pa.Array:
        offsets, ids = encode(texts)
        ids_with_eos = np.insert(ids.astype(id_dtype), offsets[1:], eos_token_id)
        return as_binary(Ragged(offsets + np.arange(len(offsets)), ids_with_eos))

    texts, n_bytes = with_copy_numbers(
        select_id_and_text(documents), text_bytes_per_file
    )
    n_files = partition_count(texts, n_bytes, text_bytes_per_file)
    sort_keys = [asc_nulls_last("doc_id"), xxhash64("text"), "copy"]
    encoded = (
        texts.repartitionByRange(n_files, *sort_keys)
        .sortWithinPartitions(*sort_keys)
        .select(
            "doc_id",
            text_udf(encode_with_eos, "binary", ENCODING_SLICE_BYTES).alias("ids"),
        )
        .withColumn("place", monotonically_increasing_id())
    )
    encoded = staged(encoded, "token-ids")
    id_to_rank = _write_token_ranking(encoded, id_dtype, vocab_size, f"{path}/ranking")

    file_stats = encoded.mapInArrow(
        lambda batches: _write_files(batches, path, id_dtype, id_to_rank),
        "file string, place long, n_documents long, n_tokens long",
    )
    files = with_prefix_sum(
        materialize(file_stats, "token-files"), "n_tokens", "place", shelf_bits=43
    )
    manifest = files.selectExpr("file", "before AS start", "n_documents", "n_tokens")
    manifest.write.parquet(f"{path}/manifest")


def read_tokens(spark: SparkSession, path: str, packed: bool = False) -> DataFrame:
    """Read each document's ``doc_id``, ``start`` offset in the corpus, ``n_tokens`` and ``ids``.

    ``ids`` holds the original token ids as an array, or as little-endian int32 bytes if ``packed``.
    """
    path = qualify_path(spark, path)
    ranking = spark.read.parquet(f"{path}/ranking").toArrow().sort_by("rank")
    rank_to_id = ranking["token_id"].to_numpy().astype("<i4")

    def read_files(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fs, directory = open_in_task(path)
        for entry in chain.from_iterable(batch.to_pylist() for batch in batches):
            start = entry["start"]
            with fs.open_input_stream(f"{directory}/{entry['file']}") as stream:
                for doc_ids, ranks in read_pages(stream):
                    ids = Ragged(ranks.offsets, rank_to_id.take(ranks.items))
                    yield pa.record_batch(
                        {
                            "doc_id": doc_ids,
                            "start": start + ids.offsets[:-1],
                            "n_tokens": ids.lengths,
                            "ids": as_binary(ids) if packed else as_lists(ids),
                        }
                    )
                    start += len(ids.items)
            if start != entry["start"] + entry["n_tokens"]:
                raise ValueError(
                    f"{entry['file']} does not hold the tokens of its manifest"
                )

    manifest = spark.read.parquet(f"{path}/manifest")
    schema = f"doc_id long, start long, n_tokens long, ids {'binary' if packed else 'array<int>'}"
    repartitioned = manifest.repartitionByRange(max(1, manifest.count()), "start")
    return repartitioned.mapInArrow(read_files, schema)


def _make_encoder_loader(definition: dict) -> Callable[[], PieceEncoder]:
    """Validate that the tokenizer splits at piece boundaries and return a worker-side loader."""
    pre_tokenizer = definition["pre_tokenizer"] or {}
    is_split_safe = (
        pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer["add_prefix_space"]
    )
    if (
        definition["normalizer"]
        or not is_split_safe
        or not added_tokens_are_split_safe(definition)
    ):
        raise ValueError(
            "expected a byte-level tokenizer without normalizer or prefix space"
        )
    tokenizer_json = json.dumps(definition)

    def load_encoder() -> PieceEncoder:
        tokenizer = Tokenizer.from_str(tokenizer_json)

        def encode_pieces(pieces: list[str]) -> Ragged:
            ids = [
                tokenizer.encode(piece, add_special_tokens=False).ids
                for piece in pieces
            ]
            lengths = np.fromiter(map(len, ids), np.int64, len(ids))
            return Ragged.from_lengths(
                lengths, np.fromiter(chain.from_iterable(ids), np.int32)
            )

        return encode_pieces

    return load_encoder


def _write_token_ranking(
    encoded: DataFrame, id_dtype: np.dtype, vocab_size: int, path: str
) -> np.ndarray:
    """Write the token frequency ranking, breaking ties by smaller id, and return each id's rank."""

    def count_ids(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(vocab_size, np.int64)
        for batch in rebatch_by_size(batches, _PAGE_BYTES):
            counts += np.bincount(
                as_bytes(batch["ids"]).items.view(id_dtype), minlength=vocab_size
            )
        yield pa.record_batch(
            {"token_id": np.flatnonzero(counts), "count": counts[counts > 0]}
        )

    partial_counts = encoded.select("ids").mapInArrow(
        count_ids, "token_id long, count long"
    )
    totals = (
        partial_counts.groupBy("token_id").agg(F.sum("count").alias("count")).toArrow()
    )
    ranked = totals.sort_by([("count", "descending"), ("token_id", "ascending")])
    ranking = ranked.add_column(0, "rank", [np.arange(len(ranked))])
    encoded.sparkSession.createDataFrame(ranking).coalesce(1).write.parquet(path)
    id_to_rank = np.zeros(vocab_size, np.uint32)
    id_to_rank[ranked["token_id"].to_numpy()] = np.arange(len(ranked))
    return id_to_rank


def _iter_contiguous_pages(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[tuple[int, pa.RecordBatch]]:
    """Yield a task's rows as pages, each keyed by the first ``place`` of its contiguous run."""
    first_row_id, next_row_id = None, None
    for batch in rebatch_by_size(batches, _PAGE_BYTES):
        row_ids = batch["place"].to_numpy()
        run_starts = np.flatnonzero(is_run_start(row_ids - np.arange(len(row_ids))))
        for start, end in zip(run_starts, [*run_starts[1:], len(row_ids)]):
            if row_ids[start] != next_row_id:
                first_row_id = int(row_ids[start])
            next_row_id = row_ids[end - 1] + 1
            yield first_row_id, batch[start:end]


def _write_files(
    batches: Iterable[pa.RecordBatch],
    path: str,
    id_dtype: np.dtype,
    id_to_rank: np.ndarray,
) -> Iterator[pa.RecordBatch]:
    """Write each contiguous run of documents to a file and yield that file's statistics."""
    fs, directory = open_in_task(path)
    for first_row_id, pages in groupby(_iter_contiguous_pages(batches), itemgetter(0)):
        file_name = f"part-{first_row_id:016x}.tokens"
        temp_path = f"{directory}/.draft-{uuid.uuid4().hex}"
        stats = {
            "file": file_name,
            "place": first_row_id,
            "n_documents": 0,
            "n_tokens": 0,
        }
        with fs.open_output_stream(temp_path) as stream:
            for _, page in pages:
                offsets, raw = as_bytes(page["ids"])
                ranks = Ragged(
                    offsets // id_dtype.itemsize, id_to_rank.take(raw.view(id_dtype))
                )
                stream.write(pack_page(page["doc_id"], ranks))
                stats["n_documents"] += len(page)
                stats["n_tokens"] += len(ranks.items)
        fs.move(temp_path, f"{directory}/{file_name}")
        yield pa.RecordBatch.from_pylist([stats])
