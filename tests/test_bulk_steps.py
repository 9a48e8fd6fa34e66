import pyarrow as pa

from captionmill.operators.images import Captioner, generate_captions
from captionmill.sources.url_lists import number_lines, read_url_list
from tests.comparing import assert_rows
from tests.fakes import FakeCaptionModel, solid
from tests.tables import create_df


def test_lines_are_numbered_in_list_order_across_files_and_splits(spark, tmp_path):
    urls = [f"h/{n * 7 % 40}.jpg" for n in range(120)]
    for name, file_urls in (
        ("b.txt", urls[20:100]),
        ("c.txt", urls[100:]),
        ("a.txt", urls[:20]),
    ):
        (tmp_path / name).write_text("\n \n".join(file_urls))
    spark.conf.set("spark.sql.files.maxPartitionBytes", "200")
    try:
        numbered_df = number_lines(read_url_list(spark, str(tmp_path)))
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    assert_rows(numbered_df.select("place", "url"), list(enumerate(urls)))


def test_captions_from_multiple_model_batches_are_returned_in_one_arrow_batch(
    spark, monkeypatch
):
    images_df = create_df(spark, "content binary", [])
    map_funcs = []
    map_in_arrow = type(images_df).mapInArrow

    def spy_map_in_arrow(df, func, schema):
        map_funcs.append(func)
        return map_in_arrow(df, func, schema)

    monkeypatch.setattr(type(images_df), "mapInArrow", spy_map_in_arrow)
    generate_captions(images_df, Captioner(FakeCaptionModel(), batch_size=3))
    shades = [n % 5 + 1 for n in range(100)]
    output_batches = map_funcs[0](
        iter([pa.record_batch({"content": list(map(solid, shades))})])
    )
    captions = [
        [caption.strip() for caption in batch["caption"].to_pylist()]
        for batch in output_batches
    ]
    assert captions == [[f"shade\n{shade}" for shade in shades]]
