"""Predefined queries, called as ``query(spark, data_dir)``, that run each operator on a full table.

The directory contains ``documents.parquet`` (doc_id, text, lang, source), ``labels.parquet`` (doc_id,
toxic) and ``embeddings.parquet`` (vec_id, embedding). Large outputs are reported as digests.
"""

import hashlib
from collections.abc import Iterable, Iterator
from itertools import batched

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    concat,
    concat_ws,
    crc32,
    lower,
    sha2,
    size,
    transform,
)

from samefirm.llm.bpe import BpeCodec
from samefirm.llm.collocations import CollocationMiner
from samefirm.llm.embedding_dedup import EmbeddingDedup
from samefirm.llm.exact_dedup import find_duplicates
from samefirm.llm.jaccard_join import JaccardJoin
from samefirm.llm.language import LanguageModel
from samefirm.llm.mixing import TemperatureSampler
from samefirm.llm.pieces import tokenizer_path
from samefirm.llm.pii import PiiDetector
from samefirm.llm.pii_candidates import KINDS
from samefirm.llm.pii_examples import generate_examples_from_documents
from samefirm.llm.prefix_trie import PrefixTrie
from samefirm.llm.repetition import RepetitionRules
from samefirm.llm.suffix_dedup import SuffixDedup
from samefirm.llm.token_files import read_tokens, write_tokens
from samefirm.llm.toxicity import THRESHOLD, ToxicityModel
from samefirm.operators.long_lists import build_sorted_chunks, stream_lists
from samefirm.workspace import new_scratch_path

BYTE_TOKENIZER = "byte_bpe_50k.json"
WORD_TOKENIZER = "word_bpe_49k.json"
END_OF_DOCUMENT = 2

_DIGESTS_PER_BATCH = 10_000


def read_table(
    spark: SparkSession, data_dir: str, name: str = "documents"
) -> DataFrame:
    """Read the named Parquet table from ``data_dir``."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def suffix_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's duplicate passages of 50+ words and its text with later occurrences removed."""
    return SuffixDedup().apply(read_table(spark, data_dir))


def mix_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sample documents to fill a budget of 80% of all words, roughly balancing the sources."""
    samples = TemperatureSampler().schedule(
        read_table(spark, data_dir), columns=["doc_id", "source"]
    )
    return samples.select("document.*", *samples.columns[1:])


def language_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language with a network trained without the ``held_out`` third."""
    documents = read_table(spark, data_dir)
    held_out = _is_in_fold(1, of=3)
    predictions = LanguageModel.fit(documents.where(~held_out)).identify(documents)
    return predictions.select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score"
    )


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's PII spans, with counts and a digest of those marked ``is_certain``."""
    documents = read_table(spark, data_dir)
    detections = PiiDetector.fit(generate_examples_from_documents(documents)).detect(
        documents
    )
    certain_spans = F.filter("spans", lambda span: span["is_certain"])

    def filter_by_kind(spans: Column, kind: str) -> Column:
        return F.filter(spans, lambda span: span["kind"] == kind)

    def serialize_spans(spans: Column) -> Column:
        ordered = concat(*(filter_by_kind(spans, kind) for kind in KINDS))
        formatted = transform(
            ordered, lambda s: concat_ws(":", s["kind"], s["start"], s["end"])
        )
        return array_join(formatted, ",")

    return detections.select(
        "doc_id",
        *(
            size(filter_by_kind(certain_spans, kind)).cast("long").alias(f"n_{kind}")
            for kind in KINDS
        ),
        sha2(serialize_spans(certain_spans), 256).alias("base_sha256"),
        serialize_spans(col("spans")).alias("spans"),
    )


def exact_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's exact-duplicate group, ignoring whitespace, and the document to keep."""
    return find_duplicates(read_table(spark, data_dir)).select(
        "doc_id",
        "keep_id",
        "group_size",
        "kept",
        lower(F.hex("digest")).alias("text_sha256"),
    )


def jaccard_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's connected component at Jaccard similarity >= 0.75 on 5-word shingles."""
    return JaccardJoin().components(read_table(spark, data_dir)).drop("text_hash")


def toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's toxicity and toxic spans, excluding the ``held_out`` quarter from training."""
    documents = read_table(spark, data_dir)
    held_out = _is_in_fold(2, of=4)
    model = ToxicityModel.fit(
        documents, read_table(spark, data_dir, "labels").where(~held_out)
    )
    predicted = (col("score") >= THRESHOLD).cast("int")
    return model.score(documents).select(
        "doc_id",
        held_out.alias("held_out"),
        "score",
        predicted.alias("predicted"),
        "spans",
    )


def token_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the tokenized corpus, read it back and return each document's position and checksum."""
    path = new_scratch_path(spark, "tokens")
    documents = read_table(spark, data_dir)
    write_tokens(documents, path, tokenizer_path(BYTE_TOKENIZER), END_OF_DOCUMENT)
    tokenized = read_tokens(spark, path, packed=True)
    return tokenized.select(
        "doc_id", "start", "n_tokens", crc32("ids").alias("ids_crc32")
    )


def bpe_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's token count, with digests of its token IDs and decoded text."""
    round_tripped = BpeCodec(tokenizer_path(WORD_TOKENIZER)).round_trip(
        read_table(spark, data_dir)
    )
    return round_tripped.select(
        "doc_id",
        size("ids").cast("long").alias("n_tokens"),
        sha2(array_join(col("ids").cast("array<string>"), " "), 256).alias(
            "ids_sha256"
        ),
        sha2("decoded", 256).alias("decoded_sha256"),
    )


def embedding_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each vector's degree and connected component at cosine similarity >= 0.9."""
    return EmbeddingDedup().components(read_table(spark, data_dir, "embeddings"))


def collocations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each language's top 2,000 collocations of two to four words with at least 30 occurrences."""
    return CollocationMiner().mine(read_table(spark, data_dir))


def quality_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's duplicate line and n-gram coverage, and whether it passes the rules."""
    return RepetitionRules().assess(read_table(spark, data_dir))


def build_trie_report(trie: PrefixTrie) -> DataFrame:
    """Return each trie node with its totals and a digest of the conversations that end there.

    The digest is the SHA-256 of their comma-separated IDs in ascending order. Tokens are code points.
    """
    schema = pa.schema({"node": pa.decimal128(38), "ends_sha256": pa.string()})

    def compute_digest(node: object, parts: Iterable[bytes]) -> tuple[object, str]:
        hasher = hashlib.sha256()
        for part in parts:
            hasher.update(part)
        return node, hasher.hexdigest()

    def hash_id_lists(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in batched(
            (compute_digest(*group) for group in stream_lists(batches)),
            _DIGESTS_PER_BATCH,
        ):
            yield pa.record_batch(list(zip(*rows)), schema)

    chunks = build_sorted_chunks(trie.ends, "node", "conv_id")
    digests = chunks.mapInArrow(hash_id_lists, chunks.toDF(*schema.names).schema)
    return trie.nodes.join(digests, "node", "left").selectExpr(
        *("conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves"),
        "saved_chars AS saved_tokens",
        "coalesce(ends_sha256, sha2('', 256)) AS ends_sha256",
    )


def _is_in_fold(fold: int, of: int) -> Column:
    """Check whether the CRC-32 of ``doc_id`` as a string, modulo ``of``, is ``fold``. False for nulls."""
    return (crc32(col("doc_id").cast("string")) % of).eqNullSafe(fold)
