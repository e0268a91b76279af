"""Pipeline that turns raw documents into packed training sequences.

Each stage takes (spark, docs, sf_dir) and processes the full output of the previous stage. All but
the last preserve the input columns. The first stage drops null and empty texts, and the third drops
duplicate rows; other nulls, extra columns and empty tables pass through.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwork.llm import recipe
from tillwork.llm.frames import store
from tillwork.llm.line_dedup import drop_duplicate_lines
from tillwork.llm.packing import pack_documents
from tillwork.llm.simhash import drop_near_duplicates
from tillwork.llm.tokenizing import tokenizer_path


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents rejected by the quality classifier, including null and empty texts."""
    return recipe.build_quality_classifier(docs, sf_dir).accepted(
        docs, recipe.QUALITY_THRESHOLD
    )


def remove_repeated_lines(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate lines across the corpus and recompute ``n_chars`` if present."""
    deduped_df = drop_duplicate_lines(docs, recipe.MAX_LINE_EDITS)
    if "n_chars" not in docs.columns:
        return deduped_df
    return deduped_df.withColumn("n_chars", F.length("text").cast("long"))


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the smallest id in each SimHash group."""
    return drop_near_duplicates(docs, recipe.SHINGLE_WORDS, recipe.SIMHASH_DISTANCE)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample or upsample whole documents to reach each source's target word count."""
    mixer, targets = recipe.build_source_mix(docs)
    return mixer.documents(targets)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return training sequence pieces with token ids, packing duplicates in separate sequences."""
    tokenizer_file = tokenizer_path(recipe.TOKENIZER_FILE)
    pieces_df = pack_documents(
        docs, tokenizer_file, recipe.PACKING_CONFIG, repeats_apart=True
    )
    return pieces_df.withColumn("ids_crc32", F.crc32("ids"))


STAGES = [
    ("quality_classifier", keep_good_documents),
    ("line_dedup", remove_repeated_lines),
    ("simhash_near_dedup", remove_near_duplicates),
    ("source_mixing", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing each result in the shared directory."""
    docs = recipe.read_corpus_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = store(stage(spark, docs, sf_dir), name)
    return docs
