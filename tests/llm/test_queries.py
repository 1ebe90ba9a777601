"""Check corpus queries against their DuckDB reference SQL and test the pipeline end to end."""

from collections import Counter
from itertools import cycle

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from lossrun.llm import licenses, pii, queries, queries_sql, toxicity
from lossrun.llm.__main__ import main
from tests.llm.support import (
    generate_text,
    collect_sorted_tuples,
    with_clashing_columns,
)
from tests.support import assert_same_table

DOCUMENT_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


@pytest.fixture(scope="module")
def tables(small_tables, tmp_path_factory):
    """Extend the small tables with duplicates and nulls in each non-key column, using new IDs."""
    data_dir = tmp_path_factory.mktemp("corpus")
    for name in ("documents", "embeddings", "pages"):
        table = pq.read_table(f"{small_tables}/{name}.parquet")
        key_column, *value_columns = table.column_names
        rows = table[:20].to_pylist() * 2
        rows += [row | {column: None} for row in rows[:3] for column in value_columns]
        extra_rows = [
            row | {key_column: 10_000 + 25 * index} for index, row in enumerate(rows)
        ]
        combined = pa.concat_tables(
            [table, pa.Table.from_pylist(extra_rows, table.schema)]
        )
        pq.write_table(combined, data_dir / f"{name}.parquet")
    return data_dir


@pytest.mark.parametrize(
    "name",
    ["embedding_duplicates", "shingle_duplicates", "archived_pages", "nearest_vectors"],
)
def test_query_matches_sql(spark, tables, name):
    connection = duckdb.connect()
    for file in tables.iterdir():
        connection.read_parquet(str(file)).create_view(file.stem)
    expected = pa.table(connection.sql(getattr(queries_sql, name.upper())))
    assert_same_table(getattr(queries, name)(spark, str(tables)), expected)


def words_by_source(docs_df):
    word_counts = Counter()
    for source, text in collect_sorted_tuples(docs_df, "source", "text"):
        word_counts[source] += len((text or "").encode().split())
    return word_counts


def test_each_stage_processes_previous_stage_output(spark, medium_tables, output):
    # Synthetic documents covering toxic text, a near-duplicate, a duplicate row, PII and nulls.
    injected_texts = {
        5000: f"{generate_text(0, 150)} stupid idiot, worthless clown",
        5001: generate_text(1, 30_000),
        5002: f"{generate_text(1, 30_000)} and a new ending",
        5003: f"{generate_text(2, 50)} write to ann.lee@example.org",
        5004: None,
        5005: "",
        None: generate_text(3, 40),
    }
    rows = [
        (i, text, None, None, None)
        for i, text in [*injected_texts.items(), (5003, injected_texts[5003])]
    ]
    docs_df = queries.read_corpus(spark, medium_tables, "documents")
    docs_df = with_clashing_columns(
        docs_df.union(spark.createDataFrame(rows, DOCUMENT_SCHEMA))
    )
    expected_dtypes, stage_rows = docs_df.dtypes, {}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs_df = output.write(name, stage(spark, docs_df, medium_tables))
        assert docs_df.dtypes == expected_dtypes
        stage_rows[name] = collect_sorted_tuples(docs_df, "doc_id", "text")

    def get_injected_ids(stage_name):
        return [i for i, _ in stage_rows[stage_name] if i in injected_texts]

    assert get_injected_ids("toxicity") == [5001, 5002, 5003, 5003, 5004, 5005, None]
    assert 850 < len(stage_rows["toxicity"]) < 950
    assert (
        get_injected_ids("near_duplicates")
        == get_injected_ids("pii")
        == [5001, 5003, 5004, 5005, None]
    )
    assert len({text for _, text in stage_rows["near_duplicates"]}) == len(
        stage_rows["pii"]
    )
    assert (
        "ann.lee" not in dict(stage_rows["pii"])[5003]
        and dict(stage_rows["pii"])[5001] == injected_texts[5001]
    )
    assert set(stage_rows["mixing"]) < set(stage_rows["pii"]) and len(
        set(stage_rows["mixing"])
    ) < len(stage_rows["mixing"])

    counts_before, counts_after = (
        words_by_source(output.read(stage)) for stage in ("pii", "mixing")
    )
    weights = dict(zip(counts_before, cycle(queries.SOURCE_WEIGHTS)))
    words_per_weight = counts_before.total() / sum(weights.values())
    # Skip the null source: it is dominated by a single document that far exceeds its target.
    for source in filter(None, weights):
        assert counts_after[source] == pytest.approx(
            weights[source] * words_per_weight, rel=0.01
        )

    first_chunks_df = corpus_pipeline.pack(spark, docs_df, medium_tables).filter(
        "start = 0"
    )
    assert collect_sorted_tuples(first_chunks_df, "doc_id") == [
        (i,) for i, _ in stage_rows["mixing"]
    ]


def test_pipeline_runs_on_empty_tables(spark, small_tables, tmp_path):
    for name in ("documents.parquet", "labels.parquet"):
        pq.write_table(pq.read_table(f"{small_tables}/{name}")[:0], tmp_path / name)
    assert corpus_pipeline.run(spark, str(tmp_path), str(tmp_path / "out")).isEmpty()
    assert {path.name for path in tmp_path.glob("out/*")} == set(
        dict(corpus_pipeline.STAGES)
    )


def test_cli_writes_query_result(spark, small_tables, tmp_path):
    main(["license_scan", small_tables, "--output", str(tmp_path / "licenses")])
    written_df = spark.read.parquet(str(tmp_path / "licenses"))
    assert collect_sorted_tuples(written_df) == collect_sorted_tuples(
        queries.license_scan(spark, small_tables)
    )


def test_shuffle_free_operators_support_streaming(spark, small_tables, output):
    docs_df = output.write(
        "arrivals", queries.read_corpus(spark, small_tables, "documents")
    )
    model = toxicity.fit_toxicity(
        docs_df, queries.read_training_labels(spark, small_tables)
    )

    def apply_operators(df):
        return licenses.scan_licenses(
            pii.pseudonymise(toxicity.drop_toxic(df, model), "key")
        )

    stream_df = spark.readStream.schema(docs_df.schema).parquet(output.path("arrivals"))
    writer = apply_operators(stream_df).writeStream.option(
        "checkpointLocation", output.path("progress")
    )
    writer.trigger(availableNow=True).start(output.path("screened")).awaitTermination()
    assert collect_sorted_tuples(output.read("screened")) == collect_sorted_tuples(
        apply_operators(docs_df)
    )
