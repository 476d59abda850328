"""All credentials in this module are fake test data."""

import hashlib
import random
import re

from tablelearn.llm.corpus import DOCUMENTS
from tablelearn.llm.jobs import secret_report
from tablelearn.runtime import small_table
from tests.support import assert_same_rows

REFERENCE_PATTERNS = [
    (
        "assign",
        r"""(?ai)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        2,
        6,
    ),
    ("access", r"AKIA[A-Z0-9]+", 0, 20),
    ("hex", r"[0-9a-f]+", 0, 24),
]
FAKE_SECRET = "MadeUpForTheTest0123456789xyzXYZqwvk"


def test_additional_secret_types_are_reported_only_when_classified_as_live(
    spark, tmp_path
):
    duplicates = [
        (doc_id, f"Bearer {FAKE_SECRET} token=abcdef", None, f"source{doc_id}", None)
        for doc_id in range(3)
    ]
    rows = [*duplicates, (3, f"😀 ghp_{FAKE_SECRET[::-1]}", None, "source0", None)]
    small_table(spark, rows, DOCUMENTS.schema).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    report = secret_report(spark, str(tmp_path)).select("spans", "n_live", "n_example")
    assert_same_rows(report, [*[("assign:44:56", 0, 2)] * 3, ("github:2:42", 1, 0)])
