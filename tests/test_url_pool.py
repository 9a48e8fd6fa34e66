import logging
from pathlib import Path

import pytest

from captionmill.operators import pool
from captionmill.plans.url_pool import build_url_pool, prepare_url_pool, publish_pool
from captionmill.sources.shards import ShardError, read_shards, stage_shards
from tests.comparing import collect_sorted_rows
from tests.fakes import FakeSession
from tests.tables import create_df, snapshot_files, write_parquet


def write_shard(path: Path, urls: list, column: str = "url") -> bytes:
    write_parquet(path, f"{column} string", [(url,) for url in urls], row_group_size=2)
    return path.read_bytes()


def read_output_lines(output_dir: Path) -> list[str]:
    return [
        line
        for part in sorted(output_dir.glob("part-*"))
        for line in part.read_text().splitlines()
    ]


@pytest.fixture
def shard_folder(tmp_path) -> Path:
    write_shard(tmp_path / "shards" / "s-9.parquet", [" a", "", "c", "a"])
    write_shard(tmp_path / "shards" / "s-10.parquet", ["b", None, "a", "b"])
    return tmp_path / "shards"


@pytest.mark.parametrize(
    ("count", "strip_first", "lines", "n_unique"),
    [
        (3, False, "baa", 4),
        (9, False, "baac", 4),
        (3, True, "bac", 3),
        (0, False, "", 4),
    ],
)
def test_url_list_contains_first_distinct_urls(
    spark, shard_folder, tmp_path, caplog, count, strip_first, lines, n_unique
):
    with caplog.at_level(logging.WARNING):
        result = build_url_pool(
            spark,
            str(shard_folder),
            str(tmp_path / "list"),
            count,
            strip_first=strip_first,
        )
    assert read_output_lines(tmp_path / "list") == list(lines)
    assert (result.loaded, result.non_blank, result.n_unique, result.written) == (
        8,
        6,
        n_unique,
        len(lines),
    )
    assert ("only 4 of the 9" in caplog.text) == (count == 9)


@pytest.mark.parametrize(
    ("urls", "counts"),
    [([" ", "a", None, "b", "a"], (5, 3, 2)), ([None, ""], (2, 0, 0))],
)
def test_metadata_is_scanned_once_for_url_list_and_counts(
    spark, tmp_path, urls, counts
):
    rows_read = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_read.add(batch.num_rows)
            yield batch

    metadata = create_df(
        spark, "url_metadata", [("s", n, url, None) for n, url in enumerate(urls)]
    )
    result = publish_pool(
        metadata.mapInArrow(count_rows, metadata.schema), str(tmp_path / "list")
    )
    assert (
        result.loaded,
        result.non_blank,
        result.n_unique,
    ) == counts and rows_read.value == len(urls)
    assert (
        collect_sorted_rows(result.urls)
        == [(0, "a", "s", 1), (1, "b", "s", 3)][: result.n_unique]
    )


def test_existing_url_list_is_not_overwritten(spark, shard_folder, tmp_path):
    (tmp_path / "list").write_text("mine\n")
    assert build_url_pool(spark, str(shard_folder), str(tmp_path / "list")).written == 0
    assert (tmp_path / "list").read_text() == "mine\n"


def test_read_shards_reads_only_top_level_parquet_files(spark, tmp_path):
    with pytest.raises(FileNotFoundError):
        read_shards(spark, str(tmp_path))
    write_shard(tmp_path / "a [1] 5%+.parquet", ["kept"], "image.link")
    for ignored_path in (
        "day=1/b.parquet",
        "folder.parquet/c.parquet",
        "d.parquet.bak",
        ".e.parquet",
    ):
        write_shard(tmp_path / ignored_path, ["ignored"], "image.link")
    assert collect_sorted_rows(read_shards(spark, str(tmp_path), "image.link")) == [
        ("a [1] 5%+.parquet", 0, "kept")
    ]


def test_shard_error_lists_unreadable_shards(spark, shard_folder):
    write_shard(shard_folder / "other.parquet", ["x"], "link")
    (shard_folder / "page.parquet").write_text("<html>not found</html>")
    with pytest.raises(ShardError, match="other.parquet, page.parquet$"):
        read_shards(spark, str(shard_folder))
    write_shard(shard_folder / "_hidden.parquet", ["x"])
    with pytest.raises(ShardError, match="_hidden.parquet"):
        read_shards(spark, str(shard_folder))


class TestStaging:
    NAMES = ("present", "flaky", "torn")

    @pytest.fixture
    def site(self, tmp_path) -> FakeSession:
        body = write_shard(tmp_path / "origin.parquet", ["f1", "p1", None])
        write_shard(tmp_path / "shards" / "present.parquet", ["p1", "p2"])
        write_shard(tmp_path / "shards" / "unlisted.parquet", ["u1"])
        truncated_response = [body[:20], ConnectionResetError()]
        pages = {
            "flaky": [503, truncated_response, [body[:20], body[20:]]],
            "torn": [truncated_response],
        }
        return FakeSession(pages, str(tmp_path / "calls"))

    @pytest.fixture
    def manifest(self, spark):
        return create_df(
            spark,
            "filename string, url string",
            [(f"{name}.parquet", name) for name in self.NAMES],
        )

    def test_downloads_only_missing_shards_and_leaves_no_partial_files(
        self, manifest, site, tmp_path
    ):
        shard_dir = tmp_path / "shards"
        assert collect_sorted_rows(
            stage_shards(manifest, str(shard_dir), site.web())
        ) == [
            ("flaky.parquet", "downloaded", 3, 3),
            ("present.parquet", "present", 0, 2),
            ("torn.parquet", "failed", 21, None),
        ]
        assert {path.name for path in shard_dir.iterdir()} == {
            "flaky.parquet",
            "present.parquet",
            "unlisted.parquet",
        }
        before = snapshot_files(shard_dir)
        stage_shards(manifest, str(shard_dir), site.web(), retries=0)
        assert (
            site.requests() == {"flaky": 3, "torn": 22}
            and snapshot_files(shard_dir) == before
        )

    def test_unavailable_shard_fails_job_unless_skip_unavailable_is_set(
        self, manifest, site, tmp_path
    ):
        paths = str(tmp_path / "shards"), str(tmp_path / "out" / "list")
        with pytest.raises(ShardError, match="torn.parquet"):
            prepare_url_pool(manifest, site.web(), *paths)
        assert not (tmp_path / "out" / "list").exists()

        first_result = prepare_url_pool(
            manifest, site.web(), *paths, skip_unavailable=True
        )
        assert read_output_lines(tmp_path / "out" / "list") == ["f1", "p1", "p2"]
        before = snapshot_files(tmp_path / "shards"), snapshot_files(tmp_path / "out")
        rerun_result = prepare_url_pool(
            manifest, site.web(), *paths, skip_unavailable=True
        )
        assert (
            snapshot_files(tmp_path / "shards"),
            snapshot_files(tmp_path / "out"),
        ) == before
        assert collect_sorted_rows(rerun_result.urls) == collect_sorted_rows(
            first_result.urls
        )

    def test_rejects_path_traversal_in_manifest(self, spark, site, tmp_path):
        manifest = create_df(
            spark, "filename string, url string", [("../x.parquet", "flaky")]
        )
        with pytest.raises(ShardError, match="not a plain file name"):
            stage_shards(manifest, str(tmp_path / "shards"), site.web())


def test_union_shards_preserves_input_order(spark):
    shard_dfs = [
        create_df(spark, "url_metadata", [("zyx"[n % 3], 0, f"u{n}", None)])
        for n in range(12)
    ]
    ordered_pool = pool.build_ordered_pool(pool.union_shards(*shard_dfs))
    assert sorted(collect_sorted_rows(ordered_pool, "pos", "url")) == [
        (n, f"u{n}") for n in range(12)
    ]
