"""Tests for the corpus queries and pipeline on sample and empty tables."""

from concurrent.futures import ThreadPoolExecutor

import duckdb
import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from tests.llm.corpus import with_conflicting_columns
from tests.support import assert_same_table, make_df
from tillwork.llm import queries
from tillwork.llm.frames import store
from tillwork.llm.recipe import read_corpus_table
from tillwork.sources.tables import table_path

EXPECTED_LEADING_COLUMNS = {
    queries.simhash_near_dedup: "doc_id:bigint,fingerprint:string,component_id:bigint",
    queries.html_extraction: "page_id:bigint,url:string,text:string,n_chars:bigint",
    queries.source_mixing: (
        "doc_id:bigint,size:bigint,source_size:bigint,target:double,taken:bigint"
    ),
    queries.url_filter: "page_id:bigint,host:string,path:string,rule:string,verdict:string",
    queries.embedding_near_dedup: "vec_id:bigint,n_links:bigint,component_id:bigint,kept:boolean",
    queries.packing: "doc_id:bigint,start:bigint,length:bigint,ids_crc32:bigint,doc_tokens:bigint",
    queries.line_dedup: "doc_id:bigint,text:string,lines_kept:bigint,lines_removed:bigint",
    queries.quality_classifier: "doc_id:bigint,held_out:boolean,score:double,predicted:int",
    queries.sharding: (
        "doc_id:bigint,size:bigint,text_crc32:bigint,law:string,shard:int,slot:bigint"
    ),
    corpus_pipeline.run: "doc_id:bigint,start:bigint,length:bigint",
}


@pytest.fixture(scope="module")
def on_empty_tables(spark, shop_dir, tmp_path_factory):
    data_dir = str(tmp_path_factory.mktemp("no-corpus"))
    for name in ("documents", "labels", "pages", "embeddings"):
        schema = pq.read_schema(table_path(shop_dir, name))
        pq.write_table(schema.empty_table(), table_path(data_dir, name))

    def run_query(query):
        result_df = query(spark.newSession(), data_dir)
        return result_df.schema.simpleString(), result_df.collect()

    with ThreadPoolExecutor(max_workers=5) as pool:
        return {
            query: pool.submit(run_query, query)
            for query in reversed(EXPECTED_LEADING_COLUMNS)
        }


@pytest.mark.parametrize(
    "query", EXPECTED_LEADING_COLUMNS, ids=lambda query: query.__name__
)
def test_empty_input_returns_empty_result(on_empty_tables, query):
    schema, rows = on_empty_tables[query].result()
    assert schema.startswith(f"struct<{EXPECTED_LEADING_COLUMNS[query]}")
    assert rows == []


def test_url_filter_matches_reference_sql(spark, shop_dir):
    with duckdb.connect() as connection:
        connection.read_parquet(table_path(shop_dir, "pages")).create_view("pages")
        expected = connection.sql(queries.URL_FILTER_SQL).to_arrow_table()
    assert_same_table(queries.url_filter(spark, shop_dir).toArrow(), expected)


def test_each_stage_processes_previous_stage_output(spark, shop_dir):
    sample_df = read_corpus_table(spark, shop_dir, "documents")
    labels = dict(
        read_corpus_table(spark, shop_dir, "labels")
        .select("doc_id", "quality")
        .collect()
    )
    clean_doc = next(
        row
        for row in sample_df.collect()
        if labels.get(row.doc_id) and row.n_chars > 3000
    )
    # Synthetic variants of the clean document: whitespace normalized, and word order reversed.
    normalized_text, reversed_text = (
        " ".join(clean_doc.text.split()[::step]) for step in (1, -1)
    )
    extra_rows = [
        (10**6, normalized_text),
        (10**6 + 1, None),
        (10**6 + 2, ""),
        (None, reversed_text),
    ]
    edge_cases_df = make_df(
        sample_df.schema.toDDL(),
        [(*row, None, None, None) for row in extra_rows] + [tuple(clean_doc)],
    )
    docs_df = with_conflicting_columns(sample_df.union(edge_cases_df))

    results, columns = [], docs_df.columns
    for name, stage in corpus_pipeline.STAGES:
        assert docs_df.columns == columns
        docs_df = store(stage(spark, docs_df, shop_dir), name)
        results.append(docs_df.collect())
    quality_ids, line_dedup_ids, unique_ids, mixed_ids, _ = (
        [row.doc_id for row in rows] for rows in results
    )

    for label, retention_rate in ((1, 1), (0, 0)):
        labeled_ids = [doc_id for doc_id in labels if labels[doc_id] == label]
        assert len({*labeled_ids} & {*quality_ids}) / len(labeled_ids) == pytest.approx(
            retention_rate, abs=0.03
        )
    assert not {10**6 + 1, 10**6 + 2} & {*quality_ids}

    lines = [
        line
        for text in {row.text for row in results[1]}
        for line in text.split("\n")
        if line
    ]
    assert len(lines) == len(set(lines))
    assert all(row.n_chars == len(row.text) for row in results[1])

    assert 10**6 in line_dedup_ids and 10**6 not in unique_ids and None in unique_ids
    assert (
        line_dedup_ids.count(clean_doc.doc_id) == 2
        and unique_ids.count(clean_doc.doc_id) == 1
    )
    assert {*mixed_ids} < {*unique_ids} < {*line_dedup_ids} < {*quality_ids} and len(
        mixed_ids
    ) > len({*mixed_ids})
    word_counts = [sum(len(row.text.split()) for row in rows) for rows in results[2:4]]
    assert word_counts[1] == pytest.approx(word_counts[0], rel=0.01)
    packed_ids = [row.doc_id for row in results[4] if row.start == 0]
    assert sorted(packed_ids, key=str) == sorted(mixed_ids, key=str)
