from pathlib import Path

from marketlake.llm import queries
from marketlake.llm.__main__ import main
from marketlake.named_queries import get_public_functions
from tests.support import collect_sorted_values


def test_cli_accepts_query_options_and_writes_output(spark, small_market, tmp_path):
    output_path = str(tmp_path / "shards")
    assert (
        main(
            [
                "ring_sharding",
                small_market.folder,
                "--n-shards",
                "2",
                "--output",
                output_path,
            ]
        )
        == 0
    )
    assert (
        collect_sorted_values(spark.read.parquet(output_path), "shard")
        == [0] * 100 + [1] * 100
    )


def test_every_query_is_documented():
    readme = Path(queries.__file__).with_name("README.md").read_text()
    assert [
        name for name in get_public_functions(queries) if f"`{name}`" not in readme
    ] == []
