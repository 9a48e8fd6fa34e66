"""Check that all built-in queries handle empty tables and produce plans that would scale on a cluster."""

import re
import shutil
from pathlib import Path

import pytest
from pyspark.sql import DataFrameWriter

from captionmill.operators.captioning import read_cached_images
from captionmill.plans import cache
from captionmill.queries import discover_queries
from captionmill.schemas import TABLE_SCHEMAS
from captionmill.sources.catalog import table_path
from tests.tables import create_df, write_parquet

QUERIES = {
    name: query
    for name, query in discover_queries().items()
    if name != "caption_with_pretrained_model"
}

EMPTY_INPUT_ROW_COUNTS = {
    "pool_funnel": 1,
    "estimate_pool_size": 1,
    "estimate_live_share": 1,
    "caption_within_time_budget": 1,
    "summarise_logged_run": 1,
    "rerun_with_warm_cache": 2,
}
QUERIES_ENDING_IN_PYTHON = {
    "decode_images",
    "preprocess_images",
    "generate_captions",
    "safe_filenames",
}


@pytest.fixture(scope="module")
def empty_dir(tmp_path_factory, awkward_dir) -> str:
    directory = tmp_path_factory.mktemp("empty")
    for table in TABLE_SCHEMAS:
        write_parquet(directory / f"{table}.parquet", table, [])
    shutil.copy(table_path(awkward_dir, "caption_model"), directory)
    return str(directory)


@pytest.fixture
def plan_of(capsys):
    def explain(df) -> str:
        capsys.readouterr()
        df.explain("formatted")
        return capsys.readouterr().out

    return explain


@pytest.fixture
def written(monkeypatch) -> list:
    """Capture DataFrames written to Parquet. These are a query's expensive stages, which its final plan omits."""
    written_dfs = []
    original_parquet = DataFrameWriter.parquet

    def spy_parquet(writer, *args, **kwargs):
        written_dfs.append(writer._df)
        original_parquet(writer, *args, **kwargs)

    monkeypatch.setattr(DataFrameWriter, "parquet", spy_parquet)
    return written_dfs


def iter_plan_nodes(*dfs):
    stack = [df._jdf.queryExecution().executedPlan() for df in dfs]
    while stack:
        node = stack.pop()
        node = node.initialPlan() if node.nodeName() == "AdaptiveSparkPlan" else node
        stack += [
            node.children().apply(index) for index in range(node.children().size())
        ]
        yield node


def test_catalogue_lists_every_query():
    catalogue = (Path(__file__).parent.parent / "docs" / "queries.md").read_text()
    assert sorted(re.findall(r"^\| `(\w+)`", catalogue, re.MULTILINE)) == sorted(
        discover_queries()
    )


@pytest.mark.parametrize("name", QUERIES)
def test_plan_shape_and_empty_tables(spark, empty_dir, plan_of, written, name):
    result_df = QUERIES[name](spark, empty_dir)
    plan = plan_of(result_df)
    assert not re.search(
        "CartesianProduct|NestedLoop|BatchEvalPython",
        "".join([plan, *map(plan_of, written)]),
    )
    assert bool(re.search("MapInArrow|ArrowEvalPython", plan)) == (
        name in QUERIES_ENDING_IN_PYTHON
    )
    has_unpartitioned_window = re.search(
        r"windowspecdefinition\(\w+#\d+L? (ASC|DESC)", plan
    )
    assert bool(has_unpartitioned_window) == (name == "shard_yield")
    assert len(result_df.collect()) == EMPTY_INPUT_ROW_COUNTS.get(name, 0)


@pytest.mark.parametrize(
    "name", ["fetch_images", "lookup_image_cache", "estimate_live_share"]
)
def test_image_bytes_are_not_shuffled(spark, awkward_dir, no_broadcasts, name):
    shuffles = [
        node
        for node in iter_plan_nodes(QUERIES[name](spark, awkward_dir))
        if node.nodeName() == "Exchange"
    ]
    assert shuffles and not any(
        "binary" in node.schema().simpleString() for node in shuffles
    )


@pytest.mark.parametrize(
    "name", ["rekey_cache_by_url", "consolidate_worker_caches", "caption_uploads"]
)
def test_image_bytes_are_not_sorted_or_shuffled_by_key(
    spark, awkward_dir, no_broadcasts, written, name
):
    # Disable automatic broadcasts; key lists whose size has been measured may still be broadcast explicitly.
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "0")
    nodes = iter_plan_nodes(QUERIES[name](spark, awkward_dir), *written)
    shuffles_and_sorts = [
        node for node in nodes if node.nodeName() in ("Exchange", "Sort")
    ]
    keyed_nodes = [
        node for node in shuffles_and_sorts if "RoundRobin" not in node.simpleString(1)
    ]
    assert keyed_nodes and not any(
        "content:binary" in node.schema().simpleString() for node in keyed_nodes
    )


def test_cache_lookup_reads_only_files_containing_hits(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(cache, "PICTURES_PER_FILE", 10)
    entries_df = create_df(
        spark,
        "cache_key string, content binary",
        [(f"{n}.jpg", b"%d" % n) for n in range(500)],
    )
    cache.shared_cache(spark, str(tmp_path)).append(entries_df)
    job_cache = cache.JobCache(spark, str(tmp_path))
    hits_df = job_cache.route(
        create_df(spark, "url string, place int", [("h/7.jpg", 0), ("h/444.jpg", 1)])
    )
    required_files = {row.cache_file for row in hits_df.collect()}
    for unused_file in (
        path for path in tmp_path.rglob("part-*") if path.name not in required_files
    ):
        unused_file.unlink()
    assert len(required_files) == 2
    assert sorted(
        row.content for row in read_cached_images(hits_df, job_cache.at_start).collect()
    ) == [b"444", b"7"]


@pytest.mark.parametrize(
    ("name", "most"),
    [("predict_url_availability", 4), ("run_utilisation", 5), ("stalled_job_tasks", 4)],
)
def test_hot_key_detection_does_not_rescan_large_tables(
    spark, awkward_dir, no_broadcasts, written, name, most
):
    nodes = iter_plan_nodes(QUERIES[name](spark, awkward_dir), *written)
    scans = [node for node in nodes if node.nodeName().startswith("Scan parquet")]
    assert (
        0
        < sum(
            awkward_dir in node.relation().location().rootPaths().toString()
            for node in scans
        )
        <= most
    )


def test_each_pass_scans_url_list_once_and_uses_bigint_line_numbers(
    spark, awkward_dir, no_broadcasts, written
):
    QUERIES["rerun_with_warm_cache"](spark, awkward_dir)
    assert (
        sum(
            node.nodeName().startswith("Scan text")
            for node in iter_plan_nodes(*written)
        )
        == 2
    )
    assert {dict(df.dtypes)["place"] for df in written if "place" in df.columns} == {
        "bigint"
    }


@pytest.mark.parametrize(
    ("name", "unread"),
    [
        ("admit_upload_requests", "content:binary"),
        ("pool_funnel", "title"),
        ("peak_tasks_in_flight", "url:string"),
    ],
)
def test_wide_columns_are_pruned(spark, awkward_dir, plan_of, name, unread):
    read_schemas = re.findall(
        "ReadSchema: .*", plan_of(QUERIES[name](spark, awkward_dir))
    )
    assert read_schemas and not any(unread in schema for schema in read_schemas)


@pytest.mark.parametrize(
    ("name", "pushed"),
    [
        ("cpu_usage", "EqualTo(mode,idle)"),
        ("memory_usage", "In(metric,"),
        ("fetch_images", "(attempt,1)"),
    ],
)
def test_filters_are_pushed_down(spark, awkward_dir, plan_of, name, pushed):
    assert pushed in "".join(
        re.findall("PushedFilters: .*", plan_of(QUERIES[name](spark, awkward_dir)))
    )
