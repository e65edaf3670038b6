"""Test that pseudonymisation leaks neither its key to query plans nor PII to the shared folder."""

import pyarrow.parquet as pq
import pytest

from roadbeat import workspace
from roadbeat.llm import pii

# The key, name and email address are synthetic test data.
KEY = "k3y-of-the-test ${x} 'é"
TEXT = "Write to Anna Brandt at qwertz@mail.test today."


@pytest.fixture
def docs(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(workspace, "shared_folder", lambda _: str(tmp_path))
    return spark.createDataFrame(
        [(1, TEXT), (2, "clean")], "doc_id BIGINT, text STRING"
    )


def test_query_plans_and_shared_folder_do_not_leak_key_or_pii(
    docs, tmp_path, monkeypatch, capsys
):
    original_write = workspace._write_and_read

    def explain_and_write(df, path):
        df.explain("extended")
        return original_write(df, path)

    monkeypatch.setattr(workspace, "_write_and_read", explain_and_write)
    replaced = pii.replace_personal_data(docs, KEY)
    replaced.explain("extended")
    plans = capsys.readouterr().out.lower()
    text = replaced.filter("doc_id = 1").first().text
    assert "sha2" in plans and "k3y" not in plans and KEY.encode().hex() not in plans
    assert "map(" not in plans and "qwertz" not in text

    (remaining_path,) = tmp_path.iterdir()
    assert pq.read_table(remaining_path).to_pylist() == [{"doc_id": 1, "text": text}]


def test_intermediate_pii_files_are_deleted_on_failure(docs, tmp_path, monkeypatch):
    def raise_disk_full(*_):
        assert any(tmp_path.iterdir())
        raise OSError("The disk is full.")

    monkeypatch.setattr(pii, "assign_surrogates", raise_disk_full)
    with pytest.raises(OSError, match="full"):
        pii.replace_personal_data(docs, KEY)
    assert not any(tmp_path.iterdir())
