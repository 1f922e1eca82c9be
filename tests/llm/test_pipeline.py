from collections import Counter

import corpus_pipeline
from ledgerwood.llm.execution import stored
from tests.llm.corpus import (
    CONFLICTING_COLUMNS,
    EDGE_CASE_DOCUMENTS,
    documents,
    random_text,
    table,
)

BENCHMARK_TEXT = random_text(-1, 25)


def test_each_stage_processes_previous_stage_output(spark, tmp_path):
    # "grunk" and "blarg" are made-up insults.
    toxic_ids = set(range(0, 400, 10))
    rows = [
        (
            doc_id,
            random_text(doc_id + 2, 60) + " grunk blarg" * (doc_id in toxic_ids),
            f"s{doc_id % 3}",
        )
        for doc_id in range(400)
    ]
    rows += [(400, rows[1][1], "s0"), (401, rows[2][1] + " more", "s1")]
    rows += [
        (402, f"{random_text(500, 40)} {BENCHMARK_TEXT}", "s2"),
        (403, random_text(12, 60), "s0"),
    ]
    rows += [(404, random_text(501, 30_000), "s3"), *EDGE_CASE_DOCUMENTS]
    labels = [(doc_id, int(doc_id in toxic_ids)) for doc_id in range(300)]
    table(spark, "doc_id long, toxic int", labels).write.parquet(
        f"{tmp_path}/labels.parquet"
    )
    benchmark_df = table(spark, "item_id long, text string", [(1, BENCHMARK_TEXT)])
    benchmark_df.write.parquet(f"{tmp_path}/benchmark.parquet")

    docs_df = input_df = documents(spark, rows)
    id_counts = [Counter(row[0] for row in rows)]
    for name, stage in corpus_pipeline.STAGES:
        docs_df = stored(stage(spark, docs_df, str(tmp_path)))
        result = docs_df.collect()
        id_counts.append(Counter(row.doc_id for row in result))
        if name != "token_shards":
            assert docs_df.columns == input_df.columns
            assert {
                row[column] for row in result for column in CONFLICTING_COLUMNS
            } == {"extra"}

    raw, non_toxic, deduplicated, decontaminated, mixed, written = id_counts
    assert non_toxic == raw - Counter(toxic_ids)
    assert deduplicated == non_toxic - Counter([400, 401, 904])
    assert decontaminated == deduplicated - Counter([402])
    assert mixed.keys() < decontaminated.keys()
    assert {mixed[doc_id] / decontaminated[doc_id] for doc_id in decontaminated} == {
        0,
        1,
        2,
        3,
    }
    assert written == mixed
