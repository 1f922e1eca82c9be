"""Tasks that die after handing on their rows, and are run again."""

from unittest.mock import patch

from pyspark import TaskContext
from pyspark.sql.classic.dataframe import DataFrame

import corpus_pipeline
from tests.support import collect_sorted


def test_the_pipeline_writes_the_same_tokens_if_batch_tasks_die_once(
    spark, small_data, tmp_path
):
    real, deaths = DataFrame.mapInArrow, tmp_path

    def dying_once(rows, work, schema):
        def run(batches):
            yield from work(batches)
            if TaskContext.get().attemptNumber() == 0:
                (deaths / work.__name__).touch()
                raise RuntimeError("stopped on purpose")

        return real(rows, run, schema)

    expected = collect_sorted(corpus_pipeline.run(spark, small_data))
    with patch.object(DataFrame, "mapInArrow", dying_once):
        assert collect_sorted(corpus_pipeline.run(spark, small_data)) == expected != []
    assert {"count_features", "sketch", "confirm", "build_shards"} <= {
        death.name for death in deaths.iterdir()
    }
