"""Run each corpus operator on its full table with the production settings from ``recipe``."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwork.llm import recipe
from tillwork.llm.embedding_dedup import embedding_groups
from tillwork.llm.frames import make_broadcast_table, utf8_bytes
from tillwork.llm.line_dedup import dedup_lines
from tillwork.llm.packing import pack_documents
from tillwork.llm.recipe import read_corpus_table
from tillwork.llm.sharding import write_shards
from tillwork.llm.simhash import simhash_groups
from tillwork.llm.style_tree import extract_main_text
from tillwork.llm.tokenizing import tokenizer_path
from tillwork.llm.url_filter import RULE_SCHEMA, apply_url_rules
from tillwork.plans.scratch import new_scratch_path


def simhash_near_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's hex SimHash and the smallest id in its near-duplicate cluster."""
    docs_df = read_corpus_table(spark, data_dir, "documents")
    clusters_df = simhash_groups(docs_df, recipe.SHINGLE_WORDS, recipe.SIMHASH_DISTANCE)
    return clusters_df.withColumn(
        "fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    )


def html_extraction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each page and add its character count."""
    texts_df = extract_main_text(read_corpus_table(spark, data_dir, "pages"))
    return texts_df.withColumn("n_chars", F.length("text").cast("long"))


def source_mixing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words sampled from each document, with its source's size and target."""
    mixer, targets = recipe.build_source_mix(
        read_corpus_table(spark, data_dir, "documents")
    )
    sources_df = make_broadcast_table(
        spark,
        "sources array<string>, source_size long, target double",
        [
            ([source], size, targets[source])
            for source, size in mixer.source_sizes.items()
        ],
    )
    copies = F.array_size("taken_for")
    return (
        mixer.ledger(targets)
        .join(sources_df, "sources")
        .select(
            "doc_id",
            "size",
            "source_size",
            "target",
            (copies * F.col("size")).alias("taken"),
            F.get("sources", 0).alias("source"),
            copies.alias("copies"),
        )
    )


def url_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each page's host, path, matching rule and allow/block verdict."""
    rules_df = spark.createDataFrame(recipe.URL_RULES, RULE_SCHEMA)
    return apply_url_rules(read_corpus_table(spark, data_dir, "pages"), rules_df)


URL_FILTER_SQL = f"""
WITH rules (host, path, verdict) AS (VALUES {", ".join(map(repr, recipe.URL_RULES))}),
urls AS (
    SELECT page_id,
           translate(regexp_extract(coalesce(url, ''), '://([^/?#]*)', 1),
                     'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS host,
           regexp_extract(coalesce(url, ''), '://[^/?#]*([^?#]*)', 1) AS path
    FROM pages
)
SELECT page_id, urls.host, urls.path, rules.host || rules.path AS rule,
       coalesce(verdict, 'allow') AS verdict
FROM urls
LEFT JOIN rules ON ends_with('.' || urls.host, '.' || rules.host)
               AND starts_with(urls.path, rules.path)
QUALIFY row_number() OVER (PARTITION BY page_id ORDER BY length(rule) DESC) = 1
"""


def embedding_near_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each vector's same-label near-duplicate links, its cluster and whether it is kept."""
    embeddings_df = read_corpus_table(spark, data_dir, "embeddings")
    return embedding_groups(embeddings_df, recipe.COSINE_THRESHOLD, label_col="label")


def packing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document chunk's position in the packed training sequences, with a checksum."""
    docs_df = read_corpus_table(spark, data_dir, "documents")
    chunks_df = pack_documents(
        docs_df, tokenizer_path(recipe.TOKENIZER_FILE), recipe.PACKING_CONFIG
    )
    checksum = F.crc32("ids").alias("ids_crc32")
    return chunks_df.select(
        "doc_id", "start", "length", checksum, "doc_tokens", "sequence_id", "offset"
    )


def line_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate lines across the corpus and count the lines removed from each document."""
    docs_df = read_corpus_table(spark, data_dir, "documents")
    return dedup_lines(docs_df.select("doc_id", "text"), recipe.MAX_LINE_EDITS)


def quality_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality score, predicted label and holdout flag."""
    docs_df = read_corpus_table(spark, data_dir, "documents")
    score = recipe.build_quality_classifier(docs_df, data_dir).score(F.col("text"))
    scored_df = docs_df.select(
        "doc_id", recipe.is_held_out().alias("held_out"), score.alias("score")
    )
    return scored_df.withColumn(
        "predicted", (F.col("score") >= recipe.QUALITY_THRESHOLD).cast("int")
    )


def sharding(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the documents to shards balanced by byte size and return a manifest of the rows."""
    docs_df = read_corpus_table(spark, data_dir, "documents").select("doc_id", "text")
    return write_shards(
        docs_df, new_scratch_path(spark, "shards"), recipe.NUM_SHARDS
    ).select(
        "doc_id",
        "size",
        F.crc32(utf8_bytes("text")).alias("text_crc32"),
        F.lit("bytes").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )
