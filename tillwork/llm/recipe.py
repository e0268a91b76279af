"""Corpus table access and production settings shared by the queries and the pipeline."""

from itertools import cycle

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwork.llm.mixing import SourceMixer
from tillwork.llm.packing import PackingConfig
from tillwork.llm.quality import QualityClassifier, fit_quality_classifier
from tillwork.llm.quota_flow import Source
from tillwork.sources.tables import table_path

QUALITY_THRESHOLD = 0.7
MAX_LINE_EDITS = 2
SHINGLE_WORDS = 4
SIMHASH_DISTANCE = 4
COSINE_THRESHOLD = 0.98
SOURCE_WEIGHTS = (5, 2, 1)
MAX_REPEATS = 3
TOKENIZER_FILE = "word_bpe_49k.json"
PACKING_CONFIG = PackingConfig(window=4096, end_id=2)
NUM_SHARDS = 16
URL_RULES = [
    ("org", "/", "allow"),
    ("example.org", "/es/", "block"),
    ("example.org", "/en/1", "block"),
    ("com", "/fr/", "allow"),
    ("com", "/de/", "block"),
]


def read_corpus_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read ``documents``, ``labels``, ``pages`` or ``embeddings`` without enforcing a schema."""
    return spark.read.parquet(table_path(data_dir, table_name))


def is_held_out() -> Column:
    """Return whether ``doc_id`` is in the 25% of documents held out for evaluation."""
    return (F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4).eqNullSafe(2)


def build_quality_classifier(docs_df: DataFrame, data_dir: str) -> QualityClassifier:
    """Fit a quality classifier for ``docs_df``, excluding the held-out labels."""
    labels_df = read_corpus_table(docs_df.sparkSession, data_dir, "labels")
    return fit_quality_classifier(docs_df, labels_df.filter(~is_held_out()))


def build_source_mix(docs_df: DataFrame) -> tuple[SourceMixer, dict[Source, float]]:
    """Return a mixer for ``docs_df`` and its targets, assigning ``SOURCE_WEIGHTS`` round-robin."""
    mixer = SourceMixer(docs_df, max_repeats=MAX_REPEATS)
    return mixer, mixer.targets(dict(zip(mixer.source_sizes, cycle(SOURCE_WEIGHTS))))
