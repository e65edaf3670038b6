"""Test the corpus pipeline end to end on sample documents mixed with edge-case rows."""

import pytest
from pyspark.sql.functions import lit

import corpus_pipeline
from roadbeat.llm.chat import expand_replies
from roadbeat.llm.licenses import scan_licenses
from roadbeat.llm.pii import replace_personal_data
from roadbeat.sources.tables import read_table
from roadbeat.workspace import materialize


def test_each_stage_transforms_rows_and_preserves_columns(spark, data):
    benchmark_text = read_table(spark, data, "benchmark").first().text
    filler = " ".join(f"w{n}" for n in range(400))
    # The email address and the insults are synthetic test data.
    injected_rows = [
        (-1, f"{filler} " + "you stupid worthless idiot " * 4),
        (-3, filler),
        (-2, filler.upper()),
        (-4, f"It is asked: {benchmark_text}"),
        (-5, "Write to someone@example.com for more of this"),
        (-6, None),
        (-6, None),
        (10**12, " ".join(f"long{n}" for n in range(100_000))),
        (None, "a document that has no id at all"),
    ]
    injected_df = spark.createDataFrame(injected_rows, "doc_id BIGINT, text STRING")
    docs = read_table(spark, data, "documents").unionByName(
        injected_df, allowMissingColumns=True
    )
    docs = docs.withColumns(
        dict.fromkeys(["key", "row", "score", "number"], lit("extra"))
    )
    columns, remaining_ids = docs.columns, []
    for name, stage in corpus_pipeline.STAGES:
        docs = materialize(stage(spark, docs, data), name)
        assert name == "bpe" or docs.columns == columns
        remaining_ids.append(
            sorted(row.doc_id for row in docs.where("doc_id < 0").collect())
        )

    assert remaining_ids[:3] == [
        [-6, -6, -5, -4, -3, -2],
        [-6, -5, -4, -3],
        [-6, -5, -3],
    ]
    assert remaining_ids[2] == remaining_ids[3] == remaining_ids[4]
    texts = {row.doc_id: row.decoded for row in docs.collect()}
    assert (texts[-3], texts[-6], texts[None]) == (filler, "", injected_rows[-1][1])
    assert "@" in texts[-5] and "someone" not in texts[-5]
    assert texts[10**12] == injected_rows[-2][1]
    assert 700 < len(texts) < 900


def test_empty_corpus_returns_no_rows_and_cleans_up(
    spark, small_data, tmp_path, monkeypatch
):
    for name in ("documents", "labels", "benchmark"):
        read_table(spark, small_data, name).limit(0).write.parquet(
            f"{tmp_path}/{name}.parquet"
        )
    monkeypatch.setattr(
        "roadbeat.workspace.shared_folder", lambda _: f"{tmp_path}/shared"
    )
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0
    assert [folder.name.split("-")[0] for folder in tmp_path.glob("shared/*")] == [
        "bpe"
    ]


@pytest.mark.parametrize(
    ("table", "operator"),
    [
        ("conversations", expand_replies),
        ("documents", scan_licenses),
        ("documents", lambda docs: replace_personal_data(docs, "key")),
    ],
)
def test_expression_operators_use_no_python_udfs(spark, small_data, table, operator):
    plan = (
        operator(read_table(spark, small_data, table))
        ._jdf.queryExecution()
        .executedPlan()
    )
    assert not any(
        node in plan.toString() for node in ("Python", "Arrow", "Pandas", "RDD")
    )
