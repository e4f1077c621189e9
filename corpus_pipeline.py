"""Pipeline that turns raw documents into the token ids of a training mix.

Each stage is a function of ``(spark, docs, sf_dir)``, where ``sf_dir`` is the directory containing
the ``documents`` and ``labels`` tables. Every stage but the last returns unmodified rows of
``docs``. Null ids, duplicate ids and extra columns pass through, and empty input gives empty
output. Texts are scored, filtered and encoded without truncation, regardless of length.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import sha2, size

from samefirm.llm.bpe import BpeCodec
from samefirm.llm.documents import staged
from samefirm.llm.exact_dedup import drop_duplicates
from samefirm.llm.jaccard_join import JaccardJoin
from samefirm.llm.mixing import TemperatureSampler
from samefirm.llm.pieces import tokenizer_path
from samefirm.llm.queries import WORD_TOKENIZER, read_table
from samefirm.llm.toxicity import ToxicityModel


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop toxic documents using a model trained on ``sf_dir``. No-op without labelled data."""
    model = ToxicityModel.fit(
        read_table(spark, sf_dir), read_table(spark, sf_dir, "labels")
    )
    return model.drop_toxic(docs)


def drop_exact_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate texts that differ only in whitespace, keeping the longest. Null equals blank."""
    return drop_duplicates(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the smallest id in each near-duplicate cluster. Texts with no words are not clustered."""
    return JaccardJoin().drop_near_copies(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample large sources and upsample small ones. Texts with no words are never sampled."""
    return TemperatureSampler().mix(docs)


def tokenize_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return ``doc_id``, ``n_tokens``, token ``ids`` and the decoded text's SHA-256 for each row."""
    tokenized_df = BpeCodec(tokenizer_path(WORD_TOKENIZER)).round_trip(docs)
    return tokenized_df.select(
        "doc_id",
        size("ids").cast("long").alias("n_tokens"),
        "ids",
        sha2("decoded", 256).alias("decoded_sha256"),
    )


STAGES = [
    ("toxicity", drop_toxic),
    ("exact_dedup", drop_exact_duplicates),
    ("jaccard_join", drop_near_copies),
    ("mix_sources", mix_sources),
    ("bpe", tokenize_documents),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, writing each result as Parquet to the shared directory."""
    docs = read_table(spark, sf_dir)
    for name, stage in STAGES:
        docs = staged(stage(spark, docs, sf_dir), name)
    return docs
