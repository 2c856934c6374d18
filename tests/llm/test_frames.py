import pickle
import subprocess
import sys

import pytest
from pyspark.sql import functions as F

from feedloom.llm import (
    capture_index,
    cascade,
    decontamination,
    embeddings,
    language,
    repeats,
    simhash,
    tokens,
    warc,
)
from feedloom.llm.frames import (
    _PickleByValue,
    bounded_sample,
    split_for_broadcast,
    collect_blocks,
)
from feedloom.llm.quotations import _parse_message
from tests.builders import values


@pytest.fixture
def rows(spark):
    return spark.range(9000, numPartitions=3).selectExpr(
        "id", "if(id % 3 = 0, -1, id DIV 30) AS key"
    )


def test_skewed_key_is_collected_into_bounded_blocks_across_tasks(rows):
    blocks_df = collect_blocks(rows, ["key"], 100)
    assert values(blocks_df.select(F.inline("members"), "key")) == values(rows)
    assert max(values(blocks_df.select(F.size("members").alias("size")), "size")) == 100
    assert blocks_df.count() == blocks_df.select("key", "block").distinct().count()
    assert (
        blocks_df.filter("key = -1").select(F.col("block") % 2**32).distinct().count()
        > 1
    )


def test_broadcast_shards_contain_each_row_once_and_respect_size_limit(rows):
    shards = [
        values(shard_df, "id") for shard_df in split_for_broadcast(rows, F.lit(1), 2000)
    ]
    assert (
        sorted(sum(shards, [])) == list(range(9000)) and max(map(len, shards)) <= 2001
    )


def test_sample_is_bounded_and_independent_of_partitioning(rows):
    sample = values(bounded_sample(rows, 9000, 50))
    assert len(sample) == 50 and sample == values(
        bounded_sample(rows.repartition(5), 9000, 50)
    )


def test_task_code_unpickles_without_package_installed(tmp_path):
    task_code = [
        *(
            capture_index._write_shard,
            cascade.BloomFilterCascade,
            decontamination._SuffixArrayShard,
            embeddings._compare_tiles,
        ),
        *(
            language.LanguageModel,
            repeats._search_shards,
            simhash._verify_candidates,
            tokens._CachedTokenCounter,
            warc._write_files,
        ),
        _parse_message,
    ]
    unpickle_script = "import pickle, sys; sys.modules['feedloom'] = None; pickle.load(sys.stdin.buffer)"
    subprocess.run(
        [sys.executable, "-c", unpickle_script],
        input=pickle.dumps(_PickleByValue(task_code)),
        cwd=tmp_path,
        check=True,
    )
